"""From raw documents to packed token sequences, in stages that each can be rerun.

A stage takes the documents that its predecessor kept and returns those that it keeps;
the last one returns where each token piece stands.  Stages read labels, where they
need them, from the folder of the input tables.  All columns of the documents pass
through unchanged, whatever their names; only cut texts and their ``n_chars`` change.
A null text counts as an empty one and stays null.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm import near_dups, packing, quality, repeats, toxicity
from stratum.session import work_root

#: Least chance of being good with which a document stays.
QUALITY = 0.3


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and the whole rows apart from any that it adds."""
    return docs.select(*used, F.struct("*").alias("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    model = quality.fit_quality(_raw(spark, sf_dir), _labels(spark, sf_dir))
    return quality.score_quality(_packed(docs, "text"), model).where(
        F.col("score") >= QUALITY).select("_row.*")


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.fit_toxicity(_raw(spark, sf_dir), _labels(spark, sf_dir))
    return toxicity.grade_toxicity(_packed(docs, "text"), model).where(~F.col("toxic")).select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-copies."""
    surplus = near_dups.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which nothing is left go."""
    rest = docs.select("doc_id", "text", F.struct(
        *(c for c in docs.columns if c != "text")).alias("_row"))
    cut = repeats.remove_repeats(rest).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("_row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return cut.select(*((changed[c] if c in changed else F.col("_row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    file = os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, f"file://{file}"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored in the shared folder."""
    docs = _raw(spark, sf_dir)
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Ready-made jobs: each operator with production settings over its whole table.

Every function takes a session and the folder that holds the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm import (bpe, embedding_links, licenses, main_text, near_dups, ordered_packing,
                         packing, quality, repeats, toxicity, winnow)


def _tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.json")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of ids and text."""
    return bpe.recode(_documents(spark, data_dir), _tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_documents(spark, data_dir), _tokenizer_file())
    return packing.pack(pieces)


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens without changing their order."""
    return ordered_packing.pack_in_order(_documents(spark, data_dir), _tokenizer_file())


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and again with its second half replaced by the next one's start.

    The edited text shows how far a fingerprint follows a change; the next document's own
    fingerprint shows how little unrelated texts share.
    """
    docs = _documents(spark, data_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = winnow.with_next(winnow.winnow(docs), "doc_id", ["text", "choices"])
    length = F.char_length("text").cast("long")
    half = F.floor(length / 2).cast("int")
    edited = rows.withColumn("n_chars", length).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), length.cast("int") - half),
        F.substring("next_text", F.lit(1), half))).drop("text", "next_text")
    edited = winnow.winnow(edited, "edited", "edited_choices")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        winnow.digest("choices").alias("fingerprint"),
        winnow.digest("edited_choices").alias("edited_fingerprint"),
        winnow.likeness("choices", "edited_choices").alias("near_edited"),
        winnow.likeness("choices", "next_choices").alias("near_next"),
        F.size("choices").alias("n_choices"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states or quotes."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings that are linked by a cosine of 0.95 or more."""
    return embedding_links.link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out to judge the scores.

    The held-out rows are those whose id's checksum is divisible by five.  A text counts
    as good from a chance of 0.3 on, so that doubtful ones stay.
    """
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words and more that earlier documents hold, from every document."""
    cut = repeats.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.grade_toxicity(docs, model).select("doc_id", "severity", "toxic")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-copies that every document belongs to."""
    return near_dups.near_duplicates(_documents(spark, data_dir))

"""Data-quality operators.  Each returns its findings as a DataFrame; none
stops a run unless it is asked to (``require_non_empty``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.combine import union_aligned


def row_counts(frames: Mapping[str, DataFrame], name: str = "table_name",
               rows: str = "rows") -> DataFrame:
    """Rows of every frame, one row per frame, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias(rows)).select(F.lit(n).alias(name), rows)
             for n, df in frames.items()]
    return union_aligned(*parts)


def require_non_empty(spark: SparkSession, frames: Mapping[str, DataFrame],
                      name: str = "table_name", rows: str = "rows") -> DataFrame:
    """Count every frame and fail naming the first empty one.

    Only the per-table counts reach the driver; the returned frame holds
    them so the caller does not recount.
    """
    counts = {r[name]: r[rows] for r in row_counts(frames, name, rows).collect()}
    empty = [n for n in frames if not counts.get(n)]
    if empty:
        raise ValueError(f"upstream table has no rows: {', '.join(empty)}")
    return spark.createDataFrame([(n, int(counts[n])) for n in frames],
                                 f"{name} string, {rows} bigint")


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL count per column of ``df`` (NaN and blank text are values), with
    the row count, in one scan: (table_name, column_name, nulls, rows)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)]))
    return (wide.select(stacked.alias("s"), "__rows")
                .select(F.lit(table).alias("table_name"), "s.column_name", "s.nulls",
                        F.col("__rows").alias("rows")))


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Fully repeated rows: rows, distinct_rows (NULL equal to NULL, NaN equal
    to NaN), surplus and repeated_groups.  Partial aggregation collapses
    repeats before the shuffle.

    Rows are told apart by 128 bits of hashes, so a task's memory depends on the
    number of rows and not on their length."""
    # A hash passes over NULLs, so where they stand is hashed as well.
    columns = [F.col(f"`{c}`") for c in df.columns]
    values = [*columns, *(c.isNull() for c in columns)]
    groups = df.groupBy(F.xxhash64(*values).alias("key"), F.xxhash64(F.lit(1), *values).alias("second_key")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("surplus"), "repeated_groups")


def key_uniqueness(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows, distinct key combinations (NULL equal to NULL), surplus and keys
    held by more than one row."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    ).select(F.lit(name).alias("key_name"), "rows", "distinct_keys",
             (F.col("rows") - F.col("distinct_keys")).alias("surplus"), "repeated_keys")


def distinct_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct composite keys, NULL counted as a value: one-row
    ``distinct_keys``.  The key is wrapped in a struct, because a
    multi-column distinct count skips every row with a NULL in any column."""
    return df.agg(F.count_distinct(F.struct(*keys)).alias("distinct_keys"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Surplus rows over distinct ``keys`` (NULL equal): one-row ``violations``."""
    return key_uniqueness(df, keys, "k").select(F.col("surplus").alias("violations"))


def check_unmatched(df: DataFrame, probe_col: str) -> DataFrame:
    """Rows whose dimension attribute ``probe_col`` is NULL."""
    return df.agg(F.count_if(F.col(probe_col).isNull()).alias("violations"))


def foreign_key_orphans(child: DataFrame, child_col: str, parent: DataFrame,
                        parent_col: str, name: str) -> DataFrame:
    """Child rows whose value matches no parent value (NULL included) and the
    distinct non-NULL unmatched values, as (child, orphan_rows, orphan_keys).

    The child is first reduced to one row per value with partial
    aggregation, so only distinct values are joined against the parent keys.
    """
    values = child.groupBy(F.col(child_col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias("v")).where(F.col("v").isNotNull()).distinct()
    unmatched = values.join(keys, on="v", how="left_anti")
    return unmatched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
        F.count("v").alias("orphan_keys"),
    ).select(F.lit(name).alias("child"), "orphan_rows", "orphan_keys")


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose ``on`` matches no parent row: one-row ``violations``."""
    return foreign_key_orphans(child, on, parent, on, on).select(
        F.col("orphan_rows").alias("violations"))


def reconcile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before, rows after and rows discarded, as one row."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).withColumn("discarded", F.col("rows_before") - F.col("rows_after"))


def layer_key_diff(lower: DataFrame, upper: DataFrame, keys: Sequence[str],
                   lower_name: str = "raw_only", upper_name: str = "clean_only") -> DataFrame:
    """Distinct keys present in exactly one of two layers (NULL equal to
    NULL), tagged with the side that has them: one full outer join of the two
    distinct key sets."""
    lk = lower.select(*keys).distinct().withColumn("__l", F.lit(True)).alias("l")
    uk = upper.select(*keys).distinct().withColumn("__u", F.lit(True)).alias("u")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    both = lk.join(uk, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"u.{k}")).alias(k) for k in keys]
    side = (F.when(F.col("u.__u").isNull(), F.lit(lower_name))
             .when(F.col("l.__l").isNull(), F.lit(upper_name)))
    return (both.select(*key_cols, side.alias("side"))
                .where(F.col("side").isNotNull()))


def freshness(frames: Sequence[DataFrame], source: str = "_source_table",
              at: str = "_ingested_at") -> DataFrame:
    """Latest load time and rows per stamped source across lineage-stamped
    frames."""
    stacked = union_aligned(*[f.select(source, at) for f in frames])
    return stacked.groupBy(F.col(source).alias("source_table")).agg(
        F.max(at).alias("last_ingested_at"), F.count(F.lit(1)).alias("rows"))

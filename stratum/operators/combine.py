"""Combining operators: enrichment joins, anti-joins, unpivot and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Left outer equi-join on one same-named key.

    Unmatched facts stay with NULL attributes; a repeated dimension key
    repeats the fact row; NULL keys never match.  No hint is given: Spark
    broadcasts the dimension when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-plans
    from the real size, so an unexpectedly large dimension falls back to a
    shuffled join instead of being pushed to every executor.
    """
    return fact.join(dim, on=on, how="left")


def orphans(child: DataFrame, parent: DataFrame, on: str,
            parent_on: str | None = None) -> DataFrame:
    """Child rows whose ``on`` value matches no parent value (NULL included)."""
    keys = parent.select(F.col(parent_on or on).alias("__key")).distinct()
    return child.join(keys, child[on] == keys["__key"], "left_anti")


def unpivot_years(df: DataFrame, ids: Sequence[str], prefix: str,
                  years: Sequence[int], year_col: str, value_col: str) -> DataFrame:
    """Turn ``<prefix><year>`` columns into rows of (year, value).

    Each input row gives exactly ``len(years)`` rows, NULL values kept.
    Plans as a single ``Expand`` over one scan.
    """
    values = [f"{prefix}{y}" for y in years]
    long = df.unpivot(list(ids), values, "__var", value_col)
    return (long.withColumn(year_col,
                            F.substring_index("__var", "_", -1).cast("int"))
                .select(*ids, year_col, value_col))


def union_aligned(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns a frame lacks become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def cast_to(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Project ``df`` onto ``schema`` (name, type): existing columns are cast,
    missing ones become typed NULLs.  Used before stacking two sources so a
    union never depends on implicit widening."""
    have = set(df.columns)
    return df.select(*[
        (F.col(n).cast(t) if n in have else F.lit(None).cast(t)).alias(n)
        for n, t in schema])

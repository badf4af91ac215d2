"""Cleaning operators: renaming, coercion, filtering, flags and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import to_double

_RANK = "__rank"


def conform(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed ``{source: target}``, in order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def coerce(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns in place.

    ``double`` columns use the numeric-literal rule (bad text and NaN become
    NULL); ``strict`` uses a plain cast that fails under ANSI mode instead.
    Other types use ``try_cast`` (or ``cast`` when strict).
    """
    out = {}
    for name, typ in types.items():
        if typ == "double":
            out[name] = to_double(name, strict=strict)
        else:
            out[name] = F.col(name).cast(typ) if strict else F.col(name).try_cast(typ)
    return df.withColumns(out)


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def flag_threshold(df: DataFrame, col: str, cutoff: float, name: str) -> DataFrame:
    """Add boolean ``name`` = ``col >= cutoff`` (inclusive bound)."""
    return df.withColumn(name, F.col(col) >= F.lit(cutoff))


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))


def keep_best(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order_by``.

    NULL keys form groups of their own.  ``order_by`` should be a total order
    over the columns that matter, so the survivor does not depend on input
    order or partitioning.  Spark plans this as a top-1 window group limit,
    applied before the shuffle as well as after it, so a hot key is reduced to
    one row per map task before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(_RANK, F.row_number().over(w))
              .filter(F.col(_RANK) == 1)
              .drop(_RANK))


def dedup_by_key(df: DataFrame, keys: Sequence[str],
                 order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``keys``; the survivor is the first under ``order_by`` when
    given, else any whole row of the group."""
    if order_by:
        return keep_best(df, keys, order_by)
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (NULL equal to NULL)."""
    return df.distinct()


def distinct_keys(df: DataFrame, col: str, n: int, position: str = "rn") -> DataFrame:
    """The ``n`` smallest distinct non-NULL values of ``col`` with their
    1-based position, in byte-wise order.  A top-k: Spark keeps at most ``n``
    values per task before the final merge."""
    top = (df.select(col).where(F.col(col).isNotNull()).distinct()
             .orderBy(col).limit(n))
    return top.select(
        F.row_number().over(Window.orderBy(col)).cast("int").alias(position), col)


def drop_overlap(fact: DataFrame, dim: DataFrame, on: str,
                 protect: Sequence[str] = ()) -> DataFrame:
    """Drop fact columns that the dimension also has, except the join key.

    Names compare case-insensitively, as Spark resolves them.  Dropping a
    column listed in ``protect`` (e.g. a dedup key) is an error.
    """
    dim_cols = {c.lower() for c in dim.columns}
    overlap = [c for c in fact.columns if c.lower() in dim_cols and c.lower() != on.lower()]
    clash = {c.lower() for c in overlap} & {p.lower() for p in protect}
    if clash:
        raise ValueError(f"dedup key columns would be dropped: {sorted(clash)}")
    return fact.drop(*overlap) if overlap else fact

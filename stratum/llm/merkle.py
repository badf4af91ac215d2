"""Manifests that prove, record by record, that a dataset is unchanged.

Every record gets a digest.  The digests of one group (say, a language) are the leaves
of a hash tree: each run of ``arity`` neighbours is hashed into one parent, until one
node, the group's subroot, is left.  The subroots are hashed into one root in the same
way.  Whoever knows the root can check a single record with the digests beside its path.

Trees are built level by level with equijoins: the first node of each run meets the
others at their own place less their slot, so all joins of a level share one
partitioning and every digest is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratum.llm.tables import stored

_STEP = "array<struct<left: string, right: string>>"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record in hex.

    Each field counts as its number of UTF-8 bytes, a colon and its text; a null as ``-``.
    So neither shifted borders nor swapped nulls go unnoticed.
    """
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, each one's number from 0 in ascending order, nulls first."""
    split = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_row", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("_row", 33)
    # One row per partition, whatever the data.
    sizes = split.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                          .alias("_before"))
    return split.join(F.broadcast(before), part == F.col("_part")).withColumn(
        "place", F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop(
        "_row", "_part", "_before")


def _climb(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of all trees, from the leaves up.

    Nodes have ``tree``, ``place`` on their level, ``size`` of that level and ``digest``;
    above the leaves also ``members``, the digests that were hashed.  A tree ends where
    its level has one node.
    """
    levels = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 1
    slot = F.col("place") % arity
    while size > 1:
        nodes = levels[-1].where("size > 1").select("tree", "place", "size", "digest")
        run = nodes.where(slot == 0).withColumnRenamed("digest", "_0")
        for k in range(1, arity):
            first = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - k
            run = run.join(nodes.where(slot == k).select(
                "tree", first.alias("place"), F.col("digest").alias(f"_{k}")),
                ["tree", "place"], "left")
        members = F.array_compact(F.array(*(f"_{k}" for k in range(arity))))
        levels.append(stored(run.select(
            "tree", F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat_ws("", members), 256).alias("digest"), members.alias("members")),
            "merkle"))
        size = -(-size // arity)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with the columns of ``tops`` for their tree and the ``path`` above them.

    ``tops`` has one row per ``tree``, with the ``path`` that goes on above its top.
    """
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        found = level.where("size = 1").join(tops, "tree")
        if above is not None:
            slot = (F.col("place") % arity).cast("int")
            join = lambda part: F.concat_ws("", part)
            step = F.struct(
                join(F.slice("_members", F.lit(1), slot)).alias("left"),
                join(F.slice("_members", slot + 2, F.lit(arity))).alias("right"))
            upper = above.select(
                "tree", F.col("place").alias("_run"), F.col("members").alias("_members"),
                F.col("path").alias("_path"), *carried)
            lower = level.where("size > 1").withColumn("_run", F.floor(F.col("place") / arity)).join(
                upper, ["tree", "_run"]).withColumn(
                "path", F.concat(F.array(step), "_path")).drop("_run", "_members", "_path")
            found = found.unionByName(lower)
        above = found
    return above


def prove(records: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id",
          arity: int = 8) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path``, which proves their digest.

    Leaves ascend by ``order`` within their ``group``, equal ones by digest; groups
    ascend too, a null first.  The last run of a level may be shorter, down to one node,
    and is hashed as well; a level of one node is not.  ``path`` lists, from the leaf up,
    the joined digests on the left and on the right of each node passed.  Input columns
    named like one of the three are replaced; all others stay.  No records give no rows.
    """
    keys = {"_group": F.col(group), "_order": F.col(order), "digest": F.col(digest)}
    rows = _numbered(records.select(*(c.alias(k) for k, c in keys.items()),
                                    F.struct("*").alias("record")), "_group", "_order", "digest")
    groups = stored(rows.groupBy("_group").agg(
        F.min("place").alias("_first"), F.count("*").alias("size")), "merkle")
    leaves = stored(rows.join(groups.withColumnRenamed("_group", "_name"),
                              F.col("_group").eqNullSafe(F.col("_name"))).select(
        F.col("_first").alias("tree"), (F.col("place") - F.col("_first")).alias("place"), "size",
        "digest", "record"), "merkle")
    levels = _climb(leaves, arity)

    tops = reduce(DataFrame.unionByName, (
        level.where("size = 1").select(F.col("tree").alias("group"), "digest") for level in levels))
    subroots = stored(_numbered(tops, "group").withColumns(
        {"tree": F.lit(0).cast("long"), "size": F.lit(groups.count())}), "merkle")
    upper = _climb(subroots, arity)
    root = upper[-1].first()
    end = records.sparkSession.range(1).select(
        F.col("id").alias("tree"), F.array().cast(_STEP).alias("path"))
    above = _descend(upper, end, arity).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")

    new = ["subroot", "root", "path"]
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in new]
    return _descend(levels, above, arity).withColumn(
        "root", F.lit(root.digest if root else None).cast("string")).select(*kept, *new)


def fold(digest: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a record's digest and the digests beside its path."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all digests beside a path, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(
        path, lambda step: F.concat(step["left"], step["right"]))), 256)


def verify(records: DataFrame, manifest: DataFrame, fields: list[str], key: str = "doc_id") -> DataFrame:
    """Whether each record of a stored manifest is still what it was.

    ``manifest`` comes from ``prove`` over the ``record_digest`` of ``fields``.  Returns
    ``key`` and ``verified``; a record missing on either side, or with a null key, isn't verified.
    """
    now = records.select(key, record_digest(*fields).alias("_now"))
    return now.join(manifest.select(key, "root", "path"), key, "full").select(
        key, F.coalesce(fold("_now") == F.col("root"), F.lit(False)).alias("verified"))

"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stratum.session import work_root


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table written below the session's shared folder and read again.

    Later steps start from the files, whichever executors are lost, and Spark plans
    them with the files' true sizes.
    """
    path = f"{work_root(table.sparkSession)}/{label}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)

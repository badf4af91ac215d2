"""stratum: a layered (raw, clean, analytical) data pipeline on Apache Spark.

The library loads batch snapshots with lineage columns, ingests landed JSON
files with checkpointed Structured Streaming, cleans and combines tables, reports
data-quality checks as DataFrames and computes literacy indicators, goal gaps
and trends.  Everything runs as DataFrame plans so Catalyst can prune columns,
push filters into the scans and pick join strategies.
"""

__version__ = "0.1.0"

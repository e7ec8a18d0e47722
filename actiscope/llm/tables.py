"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from actiscope.sources.tables import scratch_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder beside the checkpoints and read it from there.

    Later steps then start from files that every executor can read, so nothing before
    them is computed again when an executor is lost or when two steps need the rows.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

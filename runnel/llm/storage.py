"""Storing intermediate tables between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runnel.sources.tables import scratch_path


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored table.

    Unlike a checkpoint, the stored table carries over none of the constraints
    that Spark has derived for its plan; over many steps of joins these grow until
    they fill the driver's memory."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

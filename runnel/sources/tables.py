"""Locating landed tables and scratch space.

Tables are Parquet datasets named ``<base>/<name>.parquet``.  Scratch output
(materialized intermediates, job outputs of bound queries) goes under the
session's ``spark.checkpoint.dir`` - a folder every executor can reach -
never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``.  Where
    neither is set, a ``runnel-checkpoints`` folder inside the session's
    warehouse (the cluster's shared table storage) is set and used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = f"{warehouse.rstrip('/')}/runnel-checkpoints"
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/runnel-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint so later stages (and retries
    after a lost executor) read stored rows instead of recomputing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

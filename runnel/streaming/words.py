"""Streaming token counts with restart-safe output.

Running counts live in the streaming state store (keyed by token, so state
grows with the vocabulary, not the text).  Each micro-batch's changed counts
are written by ``foreachBatch`` into a folder named by the batch id with
overwrite, so a batch replayed after a failure rewrites the same folder
instead of adding to it.  The current table is, per token, the count from
the latest batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.words import explode_tokens


def running_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming ``word, count`` over all lines so far."""
    return explode_tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_counts_available(counts: DataFrame, sink_path: str, checkpoint_path: str) -> None:
    """Process all available lines, writing each batch's updated counts to
    ``<sink_path>/batch=<id>``; a rerun continues from the checkpoint."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The latest count of every token from the batch folders."""
    all_batches = spark.read.parquet(sink_path)
    return all_batches.groupBy("word").agg(
        F.max_by("count", "batch").cast("long").alias("count")
    )

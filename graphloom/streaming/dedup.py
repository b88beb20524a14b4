"""Streaming de-duplication of re-delivered rows.

A re-delivery is a row identical in all columns to an earlier one, however late
it comes.  Every distinct row is kept in the state store, so none is lost and
none comes out twice, also across restarts.  The state grows with the distinct
rows: set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider to keep it on disk instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def deduplicate(stream: DataFrame) -> DataFrame:
    """Each distinct row once, in whatever order rows arrive."""
    return stream.dropDuplicates()


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now into Parquet files at ``sink``,
    tracking offsets and state under ``checkpoint``; waits for the end."""
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q

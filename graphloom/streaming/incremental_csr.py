"""Keeping a stored CSR current from a stream of new edges.

Every micro-batch is merged with :func:`graphloom.operators.incremental.merge_edges`
under its batch id: the tables are staged and swapped in, metadata follows,
and a per-batch commit marker comes last.  The stream's checkpoint tracks
consumed offsets; a batch re-run after a restart finds its marker and is
skipped, so no batch is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from graphloom.operators.incremental import merge_edges


class CsrStreamMerger:
    """``foreachBatch`` function merging each batch into one edge type."""

    def __init__(self, csr_dir: str, prefix: str, etype: str):
        self.csr_dir = csr_dir
        self.prefix = prefix
        self.etype = etype

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_edges(batch.sparkSession, self.csr_dir, self.prefix, self.etype, batch, f"stream-{batch_id:010d}")


def run_merger(stream: DataFrame, merger: CsrStreamMerger, checkpoint: str, name: str) -> None:
    q = (
        stream.writeStream.foreachBatch(merger)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()

"""Run streams with the ``availableNow`` trigger and exactly-once semantics for each micro-batch.

Input tables are monitored for new files. Each run processes all files that have arrived since the previous run
as a single batch and then stops. A batch may contain several loads, or late files for an earlier load. The
checkpoint is stored in the lake, alongside the tables it belongs to.

Streaming state is kept in lake tables rather than Spark's state store. Late rows must never be dropped, so no
watermark could evict state and the store would grow as large as the feed. The state tables are partitioned by a
month derived from each row's key, and a batch reads only the partitions it can affect.
"""

from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, explode, lit

from wardlake.operators.joins import split_by_incoming_keys
from wardlake.operators.loads import month_label
from wardlake.operators.shaping import empty_dataframe, rebalance_for_write
from wardlake.storage.lake import CHECKPOINTS, Lake


@dataclass(frozen=True)
class Batch:
    """A micro-batch. On restart, Spark replays an unfinished batch with the same rows and batch ID."""

    rows: DataFrame
    number: int
    lake: Lake

    @property
    def part(self) -> str:
        return f"batch-{self.number}"

    def keep(self) -> DataFrame:
        """Return the rows, cached until the batch ends. Otherwise each action re-reads all columns of the source files."""
        return self.rows.persist()

    def append(
        self, table_name: str, df: DataFrame, date_col: Column | None = None, **metadata
    ) -> DataFrame:
        """Append ``df`` idempotently, overwriting any earlier attempt at this batch, and return the stored rows.

        If ``date_col`` is given, the rows are partitioned by its month.
        """
        table = self.lake.table(table_name)
        if date_col is None:
            staged = table.stage(df, self.part)
        else:
            partition = concat(lit(f"{self.part}-"), month_label(date_col))
            staged = table.stage(rebalance_for_write(df, partition), partition)
        table.publish(staged, widen=True, **metadata)
        return table.read(staged.parts)

    def earlier(
        self,
        table_name: str,
        keys: Sequence[str],
        like: DataFrame,
        days: Sequence[Column],
    ) -> DataFrame:
        """Read the rows that earlier batches appended to a month-partitioned table with the schema of ``like``.

        Partitions are pruned to the months of ``days``, evaluated on this batch's rows. Within those partitions,
        every row that matches the batch on ``keys`` is returned; non-matching rows may be omitted.
        """
        table = self.lake.table(table_name)
        prior_partitions = [
            partition
            for partition in table.parts
            if not partition.startswith(f"{self.part}-")
        ]
        if not prior_partitions:
            return empty_dataframe(self.lake.spark, like.schema)
        batch_df = self.keep()
        months = {
            month
            for (month,) in batch_df.select(explode(array(*map(month_label, days))))
            .distinct()
            .collect()
        }
        candidate_partitions = [
            partition
            for partition in prior_partitions
            if months.issuperset(partition.split("-")[2:])
        ]
        matched_df, _ = split_by_incoming_keys(
            table.read(candidate_partitions), batch_df, keys, batch_df.count()
        )
        return matched_df


def run_available_now(
    stream_df: DataFrame,
    lake: Lake,
    stream_name: str,
    batch_handler: Callable[[Batch], object],
) -> None:
    """Process all data that has arrived since ``stream_name`` last ran in this lake, then stop."""
    caller_context = copy_context()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            caller_context.run(batch_handler, Batch(batch_df, batch_id, lake))
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", f"{lake.root}/{CHECKPOINTS}/{stream_name}"
    ).start().awaitTermination()

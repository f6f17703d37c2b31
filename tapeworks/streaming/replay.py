"""Replay a recorded trade log in arrival order.

Which trades a stream drops as late depends on the batch boundaries. Reading a complete log in one
batch drops none, so reproducing a live run or simulating a restart requires incremental delivery.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql.functions import col, lit

from tapeworks.functions.times import timestamp_literal
from tapeworks.sources.folders import Folder
from tapeworks.sources.scratch import create_scratch_folder
from tapeworks.sources.trade_log import FileLog, TradeLog


class Replay:
    """Replays ``source_log`` into a temporary ``log``, in batches split at the timestamps ``cuts``.

    Records are assigned by ``logged_at``; a record exactly on a boundary goes to the later batch.
    """

    def __init__(self, source_log: TradeLog, cuts: Sequence[datetime]):
        records = source_log.read()
        spark = records.sparkSession
        path = create_scratch_folder(spark, "replay")
        cutoff_flags = (
            (col("logged_at") >= timestamp_literal(cutoff)).cast("int")
            for cutoff in cuts
        )
        batched_records = records.withColumn("portion", sum(cutoff_flags, lit(0)))
        batched_records.write.partitionBy("portion").parquet(f"{path}/waiting")
        self._folder = Folder(spark, path)
        self._portions = len(cuts) + 1
        self.log = FileLog.create(spark, f"{path}/log", source_log.place)

    def deliveries(self) -> Iterator[int]:
        """Atomically add one batch to ``log`` per iteration and yield its index."""
        for batch_index in range(self._portions):
            if self._folder.holds(f"waiting/portion={batch_index}"):
                self._folder.rename(
                    f"waiting/portion={batch_index}", f"log/portion-{batch_index}"
                )
            yield batch_index

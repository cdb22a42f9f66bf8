"""Replay archived rows through a streaming job to backfill its tables."""

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, pmod, unix_micros, xxhash64

from stopline.functions.numbers import floor_div
from stopline.sources.csv_drops import restore_csv_files
from stopline.sources.files import Files
from stopline.sources.workspace import new_scratch_path
from stopline.streaming.live import StreamingTable

DEFAULT_DELIVERIES = 3


class Replay:
    """Stage archived data as one folder per delivery and move them into `inbox` one at a time."""

    def __init__(self, spark: SparkSession):
        folder = new_scratch_path(spark, "replay")
        self.inbox = f"{folder}/inbox"
        self._staging = f"{folder}/staging"
        self._files = Files(spark, folder)
        self._files.make_folder(self.inbox)
        self._pending: deque[str] = deque()

    @classmethod
    def of_rows(
        cls, df: DataFrame, arrival_ts: Column, num_deliveries: int = DEFAULT_DELIVERIES
    ) -> "Replay":
        """Stage `df` as Parquet files, split into deliveries by equal intervals of `arrival_ts`."""
        replay = cls(df.sparkSession)
        micros = unix_micros(arrival_ts)
        start, end = (
            bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
        )
        delivery = floor_div(micros - start, (end - start) // num_deliveries + 1)
        bucketed = df.withColumn("delivery", lpad(delivery.cast("string"), 6, "0"))
        bucketed.write.partitionBy("delivery").parquet(replay._staging)
        replay._pending.extend(replay._files.names_in(replay._staging))
        return replay

    @classmethod
    def of_csv_lines(
        cls, lines: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
    ) -> "Replay":
        """Rebuild and stage CSV files from archived lines, keeping each file in one delivery."""
        replay = cls(lines.sparkSession)
        delivery = pmod(xxhash64("file_name"), lit(num_deliveries))
        restore_csv_files(
            lines.withColumn("delivery", delivery), replay._staging, "delivery"
        )
        replay._pending.extend(replay._files.names_in(replay._staging))
        return replay

    def deliver(self) -> bool:
        """Move the next delivery into the inbox. Return False if none remain."""
        if not self._pending:
            return False
        name = self._pending.popleft()
        self._files.publish(f"{self._staging}/{name}", f"{self.inbox}/{name}")
        return True


def run_replay(job: StreamingTable, *replays: Replay) -> DataFrame:
    """Run `job` on all deliveries, one from each replay at a time, and return its table."""
    query = job.start()
    try:
        while sum(replay.deliver() for replay in replays):
            query.processAllAvailable()
    finally:
        query.stop()
    return job.read()

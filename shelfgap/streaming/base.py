"""Base class for streaming jobs: a file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import changed_settings
from shelfgap.scratch import short_lived_scratch
from shelfgap.sources.schemas import TABLE_SPECS
from shelfgap.sources.stored_table import MicroBatchId, StoredTable
from shelfgap.sources.tables import Tables

# Spark's thread-local property for the running query's ID, which is stable for the life of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamJob(ABC):
    """Reads Parquet files as they arrive under `landing` and updates warehouse tables.

    Spark's checkpoint records the files in each micro-batch, and each table records the last
    micro-batch it committed, so a job can restart from any point without losing or duplicating
    rows. Late data is never dropped, so unbounded state is kept in partitioned tables rather
    than on the executors.

    Other inputs come from `tables`, which defaults to the warehouse's raw layer as of each micro-batch.
    """

    name: ClassVar[str]
    # Name of the table whose declared schema is used to read the landing files.
    feed: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    # Spark config overrides that apply only to this job's query.
    settings: ClassVar[dict[str, str]] = {}

    def __init__(
        self, warehouse: Warehouse, landing: str, tables: Tables | None = None
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing = landing
        self._tables = tables
        self._root = f"{warehouse.root}/streams/{self.name}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to `store`."""
        return stream_df

    @abstractmethod
    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        """Write one micro-batch. Must be idempotent, as an interrupted batch is replayed with the same rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`. If omitted, process the available files and stop."""
        reader = self.spark.readStream.schema(TABLE_SPECS[self.feed].schema).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(self.landing))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._root}/checkpoint")
            .foreachBatch(self._deliver)
            .trigger(**trigger)
        )
        with changed_settings(self.spark, self.settings):
            return writer.start()

    def catch_up(self, max_files: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(max_files=max_files).awaitTermination()

    def tables(self) -> Tables:
        """Return the static tables that the stream is joined with."""
        return self._tables or self.warehouse.tables()

    def own_table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a table stored under this job's folder."""
        return StoredTable(self.spark, f"{self._root}/{name}", schema, partition_by)

    def _deliver(self, rows: DataFrame, batch_number: int) -> None:
        stream_id = (
            self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY) or self.name
        )
        with short_lived_scratch(self.spark):
            self.store(rows, MicroBatchId(stream_id, batch_number))

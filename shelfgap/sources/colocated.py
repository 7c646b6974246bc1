"""Listing and allocation histories, bucketed identically so they join on session and article without a shuffle.

The shuffle happens once, at write time. After that, any aggregation, join or window on those keys runs without one.
Spark tracks bucketing only in its catalog, so the layout is saved next to the data files and each Spark session
registers the tables itself. No metastore is needed.
"""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shelfgap.files import Folder, VersionedTextFile
from shelfgap.runtime import run_concurrently
from shelfgap.sources.schemas import ALLOC_HISTORY, LISTING_HISTORY, TableSpec
from shelfgap.sources.tables import Tables

BUCKET_KEYS = ("session_id", "gen_art_number")

_HISTORY_SPECS = (LISTING_HISTORY, ALLOC_HISTORY)


class ColocatedHistories:
    """Bucketed copies of both history tables under `root`. They are committed together; old versions stay on disk."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root).qualified_path()
        self._layouts = VersionedTextFile(spark, f"{root}/layouts", "json")

    def write(self, tables: Tables, buckets: int | None = None) -> None:
        """Write both history tables in full. `buckets` defaults to the number of shuffle partitions."""
        buckets = buckets or int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        version_id = uuid4().hex

        def write_table(spec: TableSpec) -> None:
            df = tables[spec.name].to(spec.schema)
            # Rebalance by bucket first to get a few files per bucket, rather than one from every task.
            bucket_id = pmod(F.hash(*BUCKET_KEYS), lit(buckets))
            rebalanced = (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
            writer = rebalanced.write.bucketBy(buckets, *BUCKET_KEYS).sortBy(
                *BUCKET_KEYS
            )
            writer.saveAsTable(
                f"{spec.name}_{version_id}",
                "parquet",
                path=f"{self._root}/{version_id}/{spec.name}",
            )

        run_concurrently(self._spark, write_table, _HISTORY_SPECS)
        self._layouts.update(json.dumps({"pair": version_id, "buckets": buckets}))

    def read(self) -> tuple[DataFrame, ...]:
        """Return the listing and allocation tables from the latest version committed by any process."""
        if not self._layouts.last_number():
            raise FileNotFoundError(
                f"no bucketed histories have been written to {self._root}"
            )
        layout = json.loads(self._layouts.read())

        def register_table(spec: TableSpec) -> DataFrame:
            name = f"{spec.name}_{layout['pair']}"
            keys = ", ".join(BUCKET_KEYS)
            location = f"{self._root}/{layout['pair']}/{spec.name}".replace(
                "\\", "\\\\"
            ).replace("'", "\\'")
            self._spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({spec.schema.toDDL()}) USING parquet
                    CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout["buckets"]} BUCKETS LOCATION '{location}'"""
            )
            return self._spark.table(name)

        return tuple(map(register_table, _HISTORY_SPECS))

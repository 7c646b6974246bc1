"""Maintain one current row per despatch line, upserting as later loads confirm, close or re-approve lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, max_by, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfgap.functions.columns import alias_columns, row_hash
from shelfgap.functions.time import nanos_to_timestamp
from shelfgap.scratch import materialize
from shelfgap.sources.keyed_sync import diff_by_key
from shelfgap.sources.schemas import PENDING_ALLOCS
from shelfgap.sources.stored_table import StoredTable

CHANGE_TIME_COLUMNS = ("approved_at", "last_bdc_at", "last_do_at")
CHANGED_AT = f"greatest({', '.join(CHANGE_TIME_COLUMNS)})"

# Any change rewrites its whole block. Block numbers wrap around, so sparse ids cannot create unbounded partitions.
IDS_PER_BLOCK = 1 << 16
NUM_BLOCKS = 1 << 16


def id_block() -> Column:
    """Return a line's partition key. Ids increase over time, so a load of recent changes touches few partitions."""
    return expr(f"int(pmod(id div {IDS_PER_BLOCK}, {NUM_BLOCKS})) AS id_block")


def _row_precedence() -> Column:
    """Return the sort key for a line's versions: change time, confirmed quantity, closed flag, then ordered quantity.

    A hash of the whole row breaks any remaining ties, so the result never depends on load order.
    """
    sort_columns = alias_columns(
        changed=CHANGED_AT, bdc_qty="bdc_qty", is_closed="is_closed", qty="qty"
    )
    return struct(*sort_columns, row_hash(*PENDING_ALLOCS.schema.names).alias("hash"))


def newest_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row with the highest precedence."""
    return (
        rows.groupBy("id")
        .agg(max_by(struct("*"), _row_precedence()).alias("line"))
        .select("line.*")
    )


class DespatchLines:
    """The current despatch lines under `root`, plus a quarantine table of distinct rows with a null id."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType(
            [*PENDING_ALLOCS.schema, StructField("id_block", IntegerType())]
        )
        self.current = StoredTable(
            spark, f"{root}/current", schema, partition_by=["id_block"]
        )
        self.without_id = StoredTable(
            spark, f"{root}/without_id", PENDING_ALLOCS.schema
        )
        self._seen = StoredTable(
            spark, f"{root}/seen", "id bigint, hash bigint, id_block int", ["id_block"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of `pending_allocs` rows. Batches may overlap, repeat and arrive in any order."""
        self.current.merge(
            batch.where("id IS NOT NULL").select("*", id_block()), newest_versions
        )
        self.without_id.append(
            batch.where("id IS NULL").subtract(self.without_id.read())
        )

    def catch_up(self, pending: DataFrame) -> None:
        """Upsert new and changed rows from the full source, even if their timestamps are old or null.

        Does not rely on a watermark. Hashes of previously seen rows identify the candidate lines, and only
        partitions in which one of those is inserted or updated are rewritten.
        """
        hashed = pending.select(
            "*", row_hash(*pending.columns).alias("hash"), id_block()
        )
        changes = diff_by_key(hashed, self._seen.read(), ["id"])
        if changes.keys.isEmpty():
            return
        existing = self.current.partitions_of(changes.rows).where(changes.contains)
        joined = changes.rows.join(
            existing.select("id", _row_precedence().alias("stored")), "id", "left"
        )
        upserts = joined.where(isnull("stored") | (_row_precedence() > col("stored")))
        self.merge(materialize(upserts.select(*pending.columns)))
        self._seen.replace_where(changes.contains, changes.rows)

    def read(self) -> DataFrame:
        """Return the current lines, with the time of each line's last change as `changed_at`."""
        return (
            self.current.read()
            .drop("id_block")
            .withColumn("changed_at", nanos_to_timestamp(CHANGED_AT))
        )

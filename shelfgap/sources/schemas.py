"""Declared schemas for all tables, and the manifest that configures how each source table is loaded.

Timestamps are `bigint` nanoseconds since 1970-01-01 UTC. All columns are nullable.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfgap.domain import DIMENSIONS

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
NANOS = LongType()
DATE = DateType()

DAY = "_DAY"


def build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


@dataclass(frozen=True)
class TableSpec:
    """Schema, load settings and storage layout for a source table.

    `times` are the epoch-nanosecond columns, which a source may also send as timestamps or strings. `watermark` is
    the timestamp or date column for incremental loads; a table without one is fully reloaded. `split_by` is the
    numeric or timestamp column used to range-partition JDBC reads. A load fails if any `required` column
    is missing, since the detectors would treat the resulting nulls as real data.

    `partition_by` and `sort_by` define the stored table's layout; `DAY` is the UTC date of the watermark column.
    The `looked_up_by` columns get Bloom filters, so that point lookups can skip non-matching row groups.
    """

    name: str
    schema: StructType
    watermark: str | None = None
    split_by: str | None = None
    times: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    def path_in(self, folder: str) -> str:
        """Return the path of this table's Parquet file or directory in an export folder."""
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"


def _plan_metric_columns(prefix: str) -> list[tuple[DataType, str]]:
    """Return the plan metric columns that a listing row has for its category and for each attribute."""
    return [
        (NUMBER, f"{prefix}_stk_ttl {prefix}_str {prefix}_cont {prefix}_mbq"),
        (WHOLE, f"{prefix}_opt_cnt"),
        (NUMBER, f"{prefix}_disp_q {prefix}_req"),
    ]


def _split_column_names(*name_groups: str) -> tuple[str, ...]:
    return tuple(" ".join(name_groups).split())


_ATTRIBUTE_COLUMNS = (TEXT, " ".join(DIMENSIONS))

LISTING_SESSIONS = TableSpec(
    "listing_sessions",
    build_schema(
        (TEXT, "session_id"),
        (NANOS, "started_at completed_at"),
        (TEXT, "status allocation_mode"),
        (WHOLE, "majcat_count alloc_rows"),
        (NUMBER, "ship_qty_total hold_qty_total"),
    ),
    watermark="started_at",
    times=("started_at", "completed_at"),
    required=("session_id", "status"),
)

LISTING_HISTORY = TableSpec(
    "listing_history",
    build_schema(
        (TEXT, "session_id"),
        (NANOS, "parked_at approved_at"),
        (TEXT, "approved_by werks rdc maj_cat"),
        (WHOLE, "gen_art_number"),
        (TEXT, "gen_art_desc"),
        _ATTRIBUTE_COLUMNS,
        (WHOLE, "is_new"),
        (TEXT, "opt_type"),
        (WHOLE, "st_rank"),
        (NUMBER, "st_stk_v06_qty st_stk_v07_qty stk_ttl str auto_gen_art_sale"),
        (WHOLE, "age focus_w_cap focus_wo_cap i_rod listing"),
        (NUMBER, "rl_hold_qty msa_fnl_q"),
        (WHOLE, "var_count var_fnl_count"),
        *_plan_metric_columns("mj"),
        (NUMBER, "mj_req_with_exc mj_req_no_exc"),
        *(
            column_group
            for dimension in DIMENSIONS
            for column_group in _plan_metric_columns(dimension)
        ),
        (NUMBER, "per_opt_sale opt_mbq opt_req excess_stk art_excess"),
    ),
    watermark="parked_at",
    split_by="gen_art_number",
    times=("parked_at", "approved_at"),
    required=_split_column_names(
        "session_id werks rdc maj_cat gen_art_number st_rank stk_ttl listing mj_req mj_req_no_exc mj_mbq",
        *(
            f"{dimension} {dimension}_cont {dimension}_req"
            for dimension in DIMENSIONS
            if dimension != "fit"
        ),
    ),
    partition_by=("session_id",),
    sort_by=("werks",),
    looked_up_by=("gen_art_number",),
)

ALLOC_HISTORY = TableSpec(
    "alloc_history",
    build_schema(
        (TEXT, "session_id park_status werks"),
        (WHOLE, "gen_art_number"),
        (TEXT, "gen_art_desc var_art sz maj_cat"),
        _ATTRIBUTE_COLUMNS,
        (NUMBER, "mrp"),
        (WHOLE, "alloc_flag"),
        (NUMBER, "ship_qty hold_qty alloc_qty"),
        (TEXT, "alloc_wave"),
        (WHOLE, "alloc_round"),
        (TEXT, "alloc_status"),
        (WHOLE, "alloc_seq"),
        (TEXT, "alloc_phase alloc_reason alloc_remarks"),
        (NUMBER, "from_hold_qty"),
        (TEXT, "skip_reason"),
    ),
    split_by="gen_art_number",
    required=_split_column_names(
        "session_id werks gen_art_number sz maj_cat ship_qty hold_qty alloc_qty alloc_status",
        *DIMENSIONS,
    ),
    partition_by=("session_id",),
    sort_by=("werks",),
    looked_up_by=("gen_art_number",),
)

MAJCAT_QUEUE = TableSpec(
    "majcat_queue",
    build_schema(
        (TEXT, "batch_id maj_cat"),
        (WHOLE, "opt_count"),
        (TEXT, "status worker_id"),
        (WHOLE, "attempts"),
        (NANOS, "picked_at completed_at"),
        (NUMBER, "ship_qty hold_qty"),
        (WHOLE, "rows_affected"),
        (NUMBER, "duration_sec"),
        (TEXT, "error_msg allocation_mode"),
        (NANOS, "created_at"),
    ),
    watermark="created_at",
    times=("picked_at", "completed_at", "created_at"),
    required=("batch_id", "maj_cat", "status", "ship_qty"),
)

PENDING_ALLOCS = TableSpec(
    "pending_allocs",
    build_schema(
        (WHOLE, "id"),
        (TEXT, "rdc st_cd"),
        (WHOLE, "matnr qty"),
        (TEXT, "session_id article_number maj_cat"),
        (WHOLE, "gen_art_number"),
        (TEXT, "clr alloc_mode source_type"),
        (NUMBER, "alloc_qty bdc_qty do_qty"),
        (NANOS, "approved_at last_bdc_at"),
        (TEXT, "do_number"),
        (NANOS, "do_uploaded_at last_do_at"),
        (WHOLE, "is_closed"),
        (TEXT, "remarks"),
        (NUMBER, "pend_qty"),
    ),
    watermark="approved_at",
    split_by="approved_at",
    times=("approved_at", "last_bdc_at", "do_uploaded_at", "last_do_at"),
    required=("id", "st_cd", "qty", "bdc_qty", "is_closed"),
    partition_by=(DAY,),
    sort_by=("session_id", "st_cd"),
)

DC_STOCK = TableSpec(
    "dc_stock",
    build_schema(
        (TEXT, "rdc article_number"),
        (WHOLE, "gen_art_number"),
        (DATE, "stock_date"),
        (TEXT, "maj_cat gen_art_desc sz clr fab rng_seg m_vnd_cd ssn"),
        (TEXT, "mc_desc micro_mvgr macro_mvgr sub_div division seg"),
        (WHOLE, "list_flag pak_sz"),
        (
            NUMBER,
            "stk_qty hold_qty pend_qty alloc_pend fnl_q mrp v02_fresh avg_density",
        ),
    ),
    watermark="stock_date",
    split_by="gen_art_number",
    required=("rdc", "gen_art_number", "stk_qty"),
    partition_by=("stock_date",),
    sort_by=("rdc", "gen_art_number"),
)

REQUIREMENT_INPUTS = TableSpec(
    "requirement_inputs",
    build_schema(
        (TEXT, "st_cd maj_cat"),
        (WHOLE, "ten_digit"),
        (TEXT, "clr"),
        (WHOLE, "listing i_rod focus_w_cap focus_wo_cap core_flag auto_flag hh_art"),
        (NUMBER, "manual_density"),
        (NANOS, "upload_datetime"),
    ),
    watermark="upload_datetime",
    split_by="ten_digit",
    times=("upload_datetime",),
    required=("st_cd", "maj_cat", "ten_digit"),
)

SIZE_PLAN = TableSpec(
    "size_plan",
    build_schema((TEXT, "maj_cat sz"), (NUMBER, "cont")),
    required=("maj_cat", "sz", "cont"),
)

STORE_MASTER = TableSpec(
    "store_master",
    build_schema((TEXT, "st_cd st_nm st_zone st_state")),
    required=("st_cd",),
)

PRODUCT_MASTER = TableSpec(
    "product_master",
    build_schema(
        (TEXT, "article_number"),
        (WHOLE, "gen_art_number"),
        (TEXT, "maj_cat"),
        _ATTRIBUTE_COLUMNS,
        (TEXT, "sz gen_art_desc"),
        (NUMBER, "mrp"),
        (TEXT, "ssn"),
    ),
    split_by="gen_art_number",
    required=("article_number", "gen_art_number", "maj_cat", "sz"),
)

DAILY_SALES = TableSpec(
    "daily_sales",
    build_schema(
        (TEXT, "store_code article_number"), (NANOS, "sales_date"), (NUMBER, "sale_qty")
    ),
    watermark="sales_date",
    split_by="sales_date",
    times=("sales_date",),
    required=("store_code", "article_number", "sale_qty"),
    partition_by=(DAY,),
    sort_by=("store_code",),
)

PENDING_OPERATIONS = TableSpec(
    "pending_operations",
    build_schema(
        (WHOLE, "op_id"),
        (TEXT, "op_type op_key"),
        (NANOS, "op_date"),
        (TEXT, "created_by summary"),
        (WHOLE, "rows_affected"),
        (NUMBER, "qty_total"),
        (TEXT, "payload"),
        (NANOS, "reverted_at"),
        (TEXT, "reverted_by"),
    ),
    watermark="op_date",
    split_by="op_date",
    times=("op_date", "reverted_at"),
)

ATTRIBUTE_PLANS = tuple(
    TableSpec(
        f"{dimension}_plan",
        build_schema((TEXT, f"maj_cat {dimension}"), (NUMBER, "cont_pct")),
    )
    for dimension in DIMENSIONS
)

# The tables that the audit reads.
MANIFEST = (
    LISTING_SESSIONS,
    LISTING_HISTORY,
    ALLOC_HISTORY,
    MAJCAT_QUEUE,
    PENDING_ALLOCS,
    DC_STOCK,
    REQUIREMENT_INPUTS,
    SIZE_PLAN,
    STORE_MASTER,
    PRODUCT_MASTER,
    DAILY_SALES,
)

# The audit tables plus the dispatch log and attribute plans, which are replicated only for ad hoc analysis.
FULL_MANIFEST = (*MANIFEST, PENDING_OPERATIONS, *ATTRIBUTE_PLANS)

# Output schema shared by all detectors. Columns finer than a rule's grain are null.
FINDING_SCHEMA = build_schema(
    (TEXT, "rule_id session_id"),
    (DATE, "run_date"),
    (TEXT, "store maj_cat"),
    (WHOLE, "gen_art_number"),
    (TEXT, "var_art attr_dim attr_val"),
    (NUMBER, "lost_qty"),
    (TEXT, "root_cause fix_action"),
    (NUMBER, "severity"),
    (TEXT, "detail_json"),
)

# A stored alert is a finding with an ID and a creation timestamp.
ALERT_SCHEMA = StructType(
    [
        StructField("alert_id", WHOLE),
        *FINDING_SCHEMA,
        StructField("created_at", TimestampNTZType()),
    ]
)

ALERT_HISTORY = TableSpec(
    "alert_history",
    ALERT_SCHEMA,
    partition_by=("run_date",),
    sort_by=("rule_id", "session_id"),
)

TABLE_SPECS = {spec.name: spec for spec in (*FULL_MANIFEST, ALERT_HISTORY)}

"""Entry points for running individual detectors on the tables in a data folder.

Each replaces its rule's alerts for the sessions in scope in the alert table at `alert_path` (a scratch
table by default) and returns the stored alerts. Additional keyword arguments are passed as detector settings.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from shelfgap.alerts.table import AlertTable, in_rule_scopes
from shelfgap.audit import Audit
from shelfgap.detectors.attribute_mix_drift import AttributeMixDrift
from shelfgap.detectors.dc_stock_gap import DcStockGap
from shelfgap.detectors.registry import build_detectors
from shelfgap.detectors.runner import run_detectors
from shelfgap.detectors.unallocated_demand import (
    UnallocatedDemand,
    find_unmet_requirements,
)
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.functions.columns import alias_columns
from shelfgap.operators.reshape import union_all
from shelfgap.runtime import run_concurrently
from shelfgap.scratch import materialize, new_scratch_path
from shelfgap.silver.summary import session_summary
from shelfgap.sources.schemas import FINDING_SCHEMA


def _run_rule(
    spark: SparkSession,
    folder: str,
    rule_id: str,
    as_of: date,
    alert_path: str | None = None,
    **settings
) -> DataFrame:
    """Run one rule, store its findings, and read them back."""
    (detector,) = build_detectors([rule_id], {rule_id: settings})
    audit = Audit.of_folder(spark, folder, as_of)
    alerts = AlertTable(spark, alert_path or new_scratch_path(spark, "alerts"))
    run_detectors(alerts, audit, [detector])
    return (
        alerts.read()
        .where(in_rule_scopes({rule_id: detector.scope(audit)}))
        .select(*FINDING_SCHEMA.names)
    )


def unallocated_demand(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect store and category requirements that had eligible articles but did not ship in full."""
    return _run_rule(spark, folder, "R1", as_of, **options)


def size_mix_drift(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect articles shipped in a size mix that deviates from the store's sales or the size plan."""
    return _run_rule(spark, folder, "R2", as_of, **options)


def attribute_mix_drift(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect the attribute values whose shipped share deviates most from the planned share."""
    return _run_rule(spark, folder, "R3", as_of, **options)


def binding_cap(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect the planned share that most often caps a store's demand in a category."""
    return _run_rule(spark, folder, "R4", as_of, **options)


def dc_stock_gap(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect demand that the serving centre cannot cover while another centre has the article in stock."""
    return _run_rule(spark, folder, "R5", as_of, **options)


def hold_heavy(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect categories in which a session held back too much of its allocation."""
    return _run_rule(spark, folder, "R7", as_of, **options)


def stalled_despatch(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Return one network-wide alert when too many approved units lack a despatch confirmation."""
    return _run_rule(spark, folder, "R8", as_of, **options)


def category_regression(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect category jobs that failed immediately after a successful run, and route them by error."""
    return _run_rule(spark, folder, "R9", as_of, **options)


def store_starvation(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, **options
) -> DataFrame:
    """Detect stores that received less than half their requirement in several consecutive runs."""
    return _run_rule(spark, folder, "R10", as_of, **options)


def explain_all_alerts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the findings of all rules with root causes and evidence, without using an alert table."""
    audit = Audit.of_folder(spark, folder, as_of).for_many_rules()
    return union_all(
        run_concurrently(
            spark,
            lambda detector: materialize(detector.findings(audit)),
            build_detectors(),
        )
    )


def explain_unallocated_demand(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    days: int = UnallocatedDemand.days,
) -> DataFrame:
    """Return the evidence for each unallocated-demand alert as columns, a root-cause message and JSON."""
    audit = Audit.of_folder(spark, folder, as_of)
    listing = audit.listing(audit.scope(days))
    alloc = audit.alloc(audit.scope(days))
    return find_unmet_requirements(session_summary(listing, alloc)).select(
        "session_id",
        *alias_columns(store="werks"),
        "maj_cat",
        *UnallocatedDemand.evidence,
        "root_cause",
        to_json(struct(*UnallocatedDemand.evidence)).alias("detail_json"),
    )


def explain_attribute_mix_drift(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return each attribute-drift alert's planned and shipped shares, with the likely cause for its dimension."""
    gaps = AttributeMixDrift().scored_gaps(Audit.of_folder(spark, folder, as_of))
    key_columns = ["session_id", "maj_cat", "attr_dim", "attr_val"]
    metric_columns = [
        "lost_qty",
        "baseline_pct",
        "actual_pct",
        "drift_signed",
        "mj_total_ship",
    ]
    return gaps.select(
        *key_columns, *metric_columns, "likely_cause", "root_cause", "detail_json"
    )


def explain_dc_stock_gap(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return each stock-gap alert with the article, centre stock and network stock needed to plan redistribution."""
    gaps = DcStockGap().scored_gaps(Audit.of_folder(spark, folder, as_of))
    return gaps.select(
        "session_id", *DcStockGap.evidence, "severity", "root_cause", "detail_json"
    )

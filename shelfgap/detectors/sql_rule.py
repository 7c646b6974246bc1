"""Custom rules that analysts define in Spark SQL files, without changing the library.

A file such as `R6_no_demand.sql` is named after its rule and contains one query. The query can reference the
conformed views, the `scope_sessions` view and the audit date parameter `:as_of`. The scope defaults to the
successful sessions of the last 7 days; override it with comments such as `-- days: 14` or `-- status: any`.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
)

from shelfgap.alerts.table import RuleRun, in_rule_scopes
from shelfgap.audit import Audit
from shelfgap.domain import SUCCESS
from shelfgap.files import Folder
from shelfgap.operators.user_sql import run_user_query
from shelfgap.silver.views import VIEWS, conform_sessions, conformed_view
from shelfgap.sources.schemas import FINDING_SCHEMA

REQUIRED_COLUMNS = ("session_id", "run_date", "lost_qty", "severity")


@dataclass(frozen=True)
class SqlRule:
    """A rule defined in a SQL file, identified by its rule ID and file path."""

    rule_id: str
    path: str

    @classmethod
    def in_file(cls, path: str) -> "SqlRule":
        """Create a rule from a path, using the file name up to the first `_` or `.` as the rule ID."""
        return cls(re.split(r"[_.]", path.rpartition("/")[2])[0], path)

    def run(self, audit: Audit) -> RuleRun:
        """Run the query and validate its findings against the finding schema and the rule's scope.

        Out-of-scope findings are rejected because they would never be overwritten, so every run would duplicate them.
        """
        query = self._text(audit.spark)
        settings = dict(
            re.findall(r"^--\s*(days|status):\s*(\w+)\s*$", query, re.MULTILINE)
        )
        status = settings.get("status", SUCCESS)
        scope = audit.scope(
            int(settings.get("days", 7)), None if status == "any" else status
        )

        views = {name: partial(conformed_view, name, audit.tables) for name in VIEWS}
        views["scope_sessions"] = partial(conform_sessions, scope.sessions)
        result_df = run_user_query(audit.spark, query, views, {"as_of": audit.as_of})

        rule_run = RuleRun.of(self.rule_id, scope, self._as_findings(result_df))
        if not rule_run.findings.where(
            ~in_rule_scopes({self.rule_id: scope}).eqNullSafe(True)
        ).isEmpty():
            raise ValueError(
                f"{self.rule_id} has findings of another rule, or of sessions outside its scope"
            )
        return rule_run

    def _text(self, spark: SparkSession) -> str:
        folder, _, file_name = self.path.rpartition("/")
        return Folder(spark, folder or ".").read_text(file_name)

    def _as_findings(self, df: DataFrame) -> DataFrame:
        df = df.toDF(*(name.lower() for name in df.columns))
        errors = [
            f"{name} is missing" for name in REQUIRED_COLUMNS if name not in df.columns
        ]
        for field in df.schema:
            if field.name not in FINDING_SCHEMA.names:
                errors.append(f"{field.name} is unknown")
            elif not _is_compatible_type(
                field.dataType, FINDING_SCHEMA[field.name].dataType
            ):
                errors.append(f"{field.name} is {field.dataType.simpleString()}")
        if errors:
            raise ValueError(
                f"{self.rule_id} does not fit the alert record: {', '.join(errors)}"
            )
        if "rule_id" not in df.columns:
            df = df.withColumn("rule_id", lit(self.rule_id))
        return df.to(FINDING_SCHEMA)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    accepted_type = {DoubleType: NumericType, LongType: IntegralType}.get(
        type(expected), type(expected)
    )
    return isinstance(actual, accepted_type | NullType)

"""Selection of the allocator sessions that an analysis covers."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from shelfgap.domain import SUCCESS
from shelfgap.functions.columns import is_in_null_safe
from shelfgap.functions.time import nanos_in_trailing_days, nanos_to_date
from shelfgap.runtime import OnceCache


class Scope:
    """A subset of `listing_sessions`, with helpers to filter fact tables to those sessions.

    The allocator runs only a few times a day regardless of data volume, so the ids are safe to collect to the driver.
    """

    def __init__(self, sessions: DataFrame):
        self.sessions = sessions
        self._once = OnceCache()

    @classmethod
    def trailing(
        cls,
        sessions: DataFrame,
        as_of: date,
        days: int | None,
        status: str | None = SUCCESS,
    ) -> "Scope":
        """Select sessions started from `as_of - days` through `as_of`. None means any age or any status."""
        in_window = sessions.where(nanos_in_trailing_days("started_at", as_of, days))
        return cls(
            in_window if status is None else in_window.where(col("status") == status)
        )

    def latest(self) -> "Scope":
        """Narrow to the most recently started session, breaking ties by lowest id. An empty scope stays empty."""
        return Scope(self.sessions.orderBy(desc("started_at"), "session_id").limit(1))

    def only(self, session_ids: Collection[str | None]) -> "Scope":
        """Narrow to the given session ids. Their fact rows are included even if an id is unknown or null."""
        narrowed = Scope(
            self.sessions.where(is_in_null_safe("session_id", session_ids))
        )
        narrowed._once("ids", lambda: set(session_ids))
        return narrowed

    @property
    def ids(self) -> set[str | None]:
        """The session ids in this scope, collected once and cached."""
        return self._once(
            "ids",
            lambda: {
                session_id
                for (session_id,) in self.sessions.select("session_id").collect()
            },
        )

    @property
    def contains(self) -> Column:
        """A predicate that is true when a row's `session_id` is in this scope."""
        return self._once("contains", lambda: is_in_null_safe("session_id", self.ids))

    def rows_of(self, facts: DataFrame) -> DataFrame:
        """Filter a fact table to these sessions. Partitions and row groups of other sessions are pruned."""
        return facts.where(self.contains)

    def with_run_date(self, df: DataFrame) -> DataFrame:
        """Keep the rows of these sessions and add `run_date`, the UTC date on which the session started."""
        run_dates = self.sessions.select(
            "session_id", nanos_to_date("started_at").alias("run_date")
        )
        return df.join(run_dates, "session_id")

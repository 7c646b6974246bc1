"""Allocation eligibility: whether a listing row could have been shipped, and the blocking reason if not.

The flag checks only demand and stock, and a null quantity never triggers a blocking reason. Flag 1 can
therefore occur with NOT_LISTED and flag 0 with OK. A row is eligible only with flag 1 and reason OK.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import elt, expr, lit

# Blocking reasons in order of precedence, each mapped to its SQL predicate on a listing row.
BLOCKING_CONDITIONS = {
    "NO_DEMAND": "mj_req <= 0",
    "NO_STOCK": "stk_ttl <= 0",
    "NOT_LISTED": "coalesce(listing, 0) = 0",
}
REASONS = (*BLOCKING_CONDITIONS, "OK")
OK_CODE = len(REASONS)


def eligibility_flag() -> Column:
    """Return 1 if the category has demand and the article has stock, otherwise 0."""
    return expr("if(mj_req > 0 AND stk_ttl > 0, 1L, 0L)")


def reason_code() -> Column:
    """Return the 1-based index of the row's reason in `REASONS`."""
    cases = " ".join(
        f"WHEN {cond} THEN {code}"
        for code, cond in enumerate(BLOCKING_CONDITIONS.values(), 1)
    )
    return expr(f"CASE {cases} ELSE {OK_CODE} END")


def reason_name(code: Column) -> Column:
    """Map a `reason_code` to its name."""
    return elt(code, *map(lit, REASONS))


def eligibility_reason() -> Column:
    """Return the first blocking reason that applies to the row, or OK."""
    return reason_name(reason_code())


def with_eligibility(listing_df: DataFrame) -> DataFrame:
    """Add `elig_flag` and `elig_reason` to listing rows. Rows from a published view keep their existing values."""
    if "elig_flag" in listing_df.columns:
        return listing_df
    return listing_df.withColumns(
        {"elig_flag": eligibility_flag(), "elig_reason": eligibility_reason()}
    )


def is_eligible() -> Column:
    """Check that a row from `with_eligibility` has its flag set and no blocking reason."""
    return expr("elig_flag = 1 AND elig_reason = 'OK'")

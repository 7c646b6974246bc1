"""Alert severity factors and the severity buckets shown to planners.

Severity is lost units x store priority x category priority x recency x rule weight. It is unbounded.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, elt, expr, lit

# Default for a store or category whose priority is unknown.
NEUTRAL_PRIORITY = 0.5

# Fraction of an alert's severity retained from one day to the next.
DAILY_DECAY = 0.95

# Buckets in ascending order of severity, and the exclusive lower bounds of the last three.
BUCKETS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
BUCKET_THRESHOLDS = (100, 1000, 5000)


def coalesce_priority(priority: str) -> Column:
    """Replace a null priority with `NEUTRAL_PRIORITY`."""
    return expr(f"coalesce(double({priority}), {NEUTRAL_PRIORITY}D)")


def linear_priority(rank: str) -> Column:
    """Return 1 for rank 1, decreasing by 0.05 per rank to a minimum of 0.05. A null rank defaults to 20."""
    return expr(f"least(greatest(1 - 0.05D * (coalesce({rank}, 20) - 1), 0.05D), 1)")


def reciprocal_priority(rank: str) -> Column:
    """Return 1 / rank capped at 1, or `NEUTRAL_PRIORITY` for a null or zero rank."""
    return coalesce_priority(f"CASE WHEN {rank} != 0 THEN least(1 / {rank}, 1) END")


def scaled_priority(rank: str, best_rank: str, worst_rank: str) -> Column:
    """Min-max scale a rank from 1 (best) to 0 (worst). A null rank or zero range gives `NEUTRAL_PRIORITY`."""
    return coalesce_priority(
        f"1 - try_divide({rank} - {best_rank}, {worst_rank} - {best_rank})"
    )


def recency_decay(run_date: str, as_of: date, base: float = DAILY_DECAY) -> Column:
    """Compute the exponential decay factor: `base` raised to the alert's age in days."""
    return F.pow(lit(base), datediff(lit(as_of), expr(run_date)))


def severity() -> Column:
    """Compute the severity score as the product of the five factor columns."""
    return expr(
        "lost_qty * store_priority * majcat_priority * recency_decay * rule_weight"
    )


def bucket_weight(score: str) -> Column:
    """Map a score to its bucket number, from 1 (LOW, also used for null) to 4 (CRITICAL)."""
    return expr(
        " + ".join(
            [
                "1",
                *(
                    f"if({score} > {threshold}, 1, 0)"
                    for threshold in BUCKET_THRESHOLDS
                ),
            ]
        )
    )


def severity_bucket(score: str) -> Column:
    """Map a score to its bucket name."""
    return elt(bucket_weight(score), *map(lit, BUCKETS))

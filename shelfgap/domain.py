"""Domain constants shared by all layers of the audit."""

from datetime import date

# Default audit date for the named queries. Transformations never read the system clock.
DEFAULT_AUDIT_DAY = date(2024, 1, 30)

# Status of an allocator run (a session) that finished normally.
SUCCESS = "SUCCESS"

# Article attributes for which planners set a target share.
DIMENSIONS = (
    "merge_rng_seg",
    "rng_seg",
    "m_yarn_02",
    "weave_2",
    "fab",
    "clr",
    "m_vnd_cd",
    "fit",
)

# Default weight of each rule in the severity score. Rule ID R6 is reserved.
RULE_WEIGHTS = {
    "R1": 1.0,
    "R2": 0.7,
    "R3": 0.7,
    "R4": 0.9,
    "R5": 0.8,
    "R7": 0.5,
    "R8": 1.5,
    "R9": 1.2,
    "R10": 1.0,
}
RULE_IDS = tuple(RULE_WEIGHTS)

"""Message formatting and keyword-based text classification."""

import re
from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, when

UNKNOWN = "?"


def format_plain_number(value: str) -> Column:
    """Format a number without scientific notation, omitting the fractional part for whole numbers."""
    return expr(
        f"""CASE WHEN ({value}) = rint({value}) AND abs({value}) < 1e18 THEN string(bigint({value}))
                 WHEN abs({value}) >= 1e-3 AND abs({value}) < 1e7 THEN string({value})
                 ELSE format_number(double({value}), '0.#########') END"""
    )


def _format_field(value: str, format_spec: str) -> Column:
    if format_spec == "n":
        return coalesce(format_plain_number(value), lit(UNKNOWN))
    if format_spec == "%":
        return concat(_format_field(f"rint(({value}) * 1000) / 10", "n"), lit("%"))
    return expr(f"coalesce(string({value}), '{UNKNOWN}')")


def render_template(template: str) -> Column:
    """Render a template from columns: `{x}` as text, `{x:n}` as a number, `{x:%}` as a percentage.

    Null fields render as a question mark, so the result is never null.
    """
    parts = []
    for literal_text, field_name, format_spec, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if field_name:
            parts.append(_format_field(field_name, format_spec))
    return concat(*parts)


def contains_any(text: str, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring ASCII case. Null text returns null."""
    return expr(text).rlike("(?i)" + "|".join(re.escape(phrase) for phrase in phrases))


def classify_text(text: str, phrases_by_label: Mapping[str, Iterable[str]]) -> Column:
    """Return the first label with a phrase that occurs in the text, or null if none match."""
    return coalesce(
        *(
            when(contains_any(text, phrases), label)
            for label, phrases in phrases_by_label.items()
        )
    )

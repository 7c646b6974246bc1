"""Secret detection and redaction with Spark expressions, based on known patterns and high-entropy strings.

For each entropy rule, every sufficiently long run of characters from its alphabet is a candidate. A sliding
window moves over the run, incrementally updating two character counts and the entropy at each step. The run
is a secret if any window reaches the rule's threshold. Allow-listed substrings are removed from the run first.

All processing is row-wise and needs no shuffle. Spans are zero-based, end-exclusive code point offsets.
"""

import math
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    col,
    concat,
    decode,
    encode,
    exists,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfgap.llm.columns import (
    integer_sequence,
    let,
    double_array_literal,
    sanitize_text,
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match of `pattern` is reported only if it also contains a match of `needs`."""

    kind: str
    pattern: str
    needs: str = ""


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of `alphabet` in which any `window` consecutive characters reach `min_bits` of entropy per character.

    Rules with the same kind and alphabet are alternatives: a run that satisfies any of them yields one span.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


_SPAN_FIELDS = ("kind", "start", "end")
_BASE64 = ascii_letters + digits + "+/_-"
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)

SECRET_PATTERNS = (
    # A value that is too short must still consume its text, so the length is checked after matching.
    SecretPattern(
        "assign", _ASSIGNMENT_PATTERN + "+", needs="^" + _ASSIGNMENT_PATTERN + "{8}"
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", hexdigits, 24, 3.1),
    EntropyRule("entropy_base36", ascii_uppercase + digits, 20, 3.5),
    EntropyRule("entropy_base64", _BASE64, 20, 3.7),
    EntropyRule("entropy_base64", _BASE64, 24, 4.0),
    EntropyRule("entropy_lower_base36", ascii_lowercase + digits, 20, 3.5),
)

# Words in an identifier must contain a vowel; acronyms and numbers end where the next word begins.
_IDENTIFIER_PART_PATTERN = r"(?=[A-Z]?[a-z]*[aeiouy]|[AEIOU])[A-Za-z][a-z]++|[A-Z]{2,}(?![a-z])|[Vv]?[0-9]{1,4}+(?![0-9a-z])|[/_-]"

# Long runs are scanned in chunks of this many windows, stopping at the first high-entropy chunk.
_WINDOWS_PER_CHUNK = 64

# Substrings of a candidate that match one of these patterns are ignored; only the remainder is checked.
ALLOW_LIST = (
    # Numbers and UUIDs.
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Lowercase, uppercase or capitalized words, alone or joined into identifiers, slugs and paths.
    r"^(?:[A-Za-z][a-z]{2,}+|[a-z]++(?![^+/_-])|[A-Z]++(?![^+/_-])|[0-9]++(?![^+/_-])|[+/_-])++$",
    # Identifiers with acronyms and numbers, if they are mixed-case, pronounceable and have a word of 5+ letters.
    rf"^(?=.*[A-Z])(?=.*[A-Za-z][a-z]{{4}})(?!.*[b-df-hj-np-tv-xz]{{5}})(?:{_IDENTIFIER_PART_PATTERN})++$",
    # Placeholders, and sequential letters or digits (matched greedily).
    f"(?i:example|placeholder|changeme|abcdefgh{'?'.join(ascii_lowercase[8:])}?|012345678?9?)",
)


def find_secret_spans(
    text: Column | str = "text",
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all (kind, start, end) spans in the text, sorted by start and then by rule order. Spans may overlap.

    The allow-list only suppresses entropy findings, never known patterns. Null text has no spans.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    detectors = [
        (shape.kind, shape.pattern, _regex_predicate(shape.needs)) for shape in shapes
    ]
    rule_groups: dict[tuple[str, str], list[EntropyRule]] = {}
    for rule in entropy_rules:
        rule_groups.setdefault((rule.kind, rule.alphabet), []).append(rule)
    detectors += [
        (
            kind,
            _build_candidate_pattern(group),
            _high_entropy_predicate(group, allow_pattern),
        )
        for (kind, _), group in rule_groups.items()
    ]

    def collect_spans(text: Column) -> Column:
        sorted_spans = sort_array(
            concat(
                *(
                    _find_match_spans(text, rank, *detector)
                    for rank, detector in enumerate(detectors)
                )
            )
        )
        return transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
        )

    return let(sanitize_text(text), collect_spans)


def scan_secrets(docs: DataFrame, **settings) -> DataFrame:
    """Add a `spans` column (see `find_secret_spans`), replacing any existing column with that name.

    Rows are scanned independently, so duplicate rows get identical results and other columns may be null.
    Empty input yields empty output.
    """
    return docs.withColumn("spans", find_secret_spans("text", **settings))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", **settings) -> DataFrame:
    """Replace each group of overlapping spans in `text` with `mask`. Null text and text without secrets are unchanged."""

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_spans(sanitize_text(), spans, mask)
        ).otherwise(col("text"))

    return docs.withColumn("text", let(find_secret_spans("text", **settings), redact))


def max_window_entropy(candidate: Column, rule: EntropyRule) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string at least one window long.

    For character counts c in a window of size w, the entropy is log2(w) - sum(c * log2(c)) / w. The
    accumulator tracks the counts, that sum and its running minimum.
    """
    window = rule.window
    alphabet_size = len(rule.alphabet)
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 2))]
    term_lookup = double_array_literal(terms)

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(
        state: Column, code: Column, delta: int, min_total: Column
    ) -> Column:
        counts = state["counts"]
        count = state["counts"][code]
        new_counts = concat(
            F.slice(counts, 1, code),
            array(count + delta),
            F.slice(counts, code + 2, alphabet_size),
        )
        return make_state(
            new_counts,
            state["total"] - term_lookup[count] + term_lookup[count + delta],
            min_total,
        )

    def min_window_total(codes: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            def evict_if_full(state: Column) -> Column:
                evicted_state = update_count(
                    state,
                    codes[pos - (window - 1)],
                    -1,
                    least(state["lowest"], state["total"]),
                )
                return when(pos < window - 1, state).otherwise(evicted_state)

            return let(update_count(acc, codes[pos], 1, acc["lowest"]), evict_if_full)

        initial_state = make_state(
            array_repeat(lit(0), alphabet_size), lit(0.0), lit(terms[window])
        )
        return aggregate(
            integer_sequence(0, size(codes)),
            initial_state,
            slide_window,
            lambda acc: acc["lowest"],
        )

    codes = transform(
        split(candidate, ""), lambda char: position(char, lit(rule.alphabet)) - 1
    )
    return F.round(math.log2(window) - let(codes, min_window_total) / window, 9)


def _regex_predicate(pattern: str) -> Callable[[Column], Column]:
    return lambda match: match.rlike(pattern)


def _build_candidate_pattern(rules: Sequence[EntropyRule]) -> str:
    min_window_rule = min(rules, key=lambda rule: rule.window)
    return rf"[\Q{min_window_rule.alphabet}\E]{{{min_window_rule.window},}}"


def _high_entropy_predicate(
    rules: Sequence[EntropyRule], allow_pattern: str
) -> Callable[[Column], Column]:
    def is_secret(segment: Column) -> Column:
        return ~segment.rlike(allow_pattern) & reduce(
            or_, (_has_high_entropy_window(segment, rule) for rule in rules)
        )

    return lambda candidate: exists(split(candidate, allow_pattern), is_secret)


def _has_high_entropy_window(candidate: Column, rule: EntropyRule) -> Column:
    def meets_threshold(chunk: Column) -> Column:
        # Reaching `min_bits` requires 2**min_bits distinct characters, so most low-entropy chunks skip the aggregation.
        has_enough_distinct = size(array_distinct(split(chunk, ""))) >= 2**rule.min_bits
        return has_enough_distinct & (max_window_entropy(chunk, rule) >= rule.min_bits)

    # The lookahead makes chunks overlap, so every window is fully contained in one chunk.
    window = rule.window
    chunk_pattern = f"(?=(.{{{window},{window + _WINDOWS_PER_CHUNK - 1}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    return exists(regexp_extract_all(candidate, lit(chunk_pattern), 1), meets_threshold)


def _find_match_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    is_secret: Callable[[Column], Column],
) -> Column:
    """Return (start, rank, kind, end) for the leftmost non-overlapping matches that satisfy `is_secret`.

    Spark returns the matches and the gaps between them but no offsets, so offsets are a prefix sum of their lengths.
    """

    def locate_secrets(matches: Column, secret_indices: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(i: Column) -> Column:
                fields = {
                    "start": ends[i] - length(matches[i]),
                    "rank": rank,
                    "kind": kind,
                    "end": ends[i],
                }
                return struct(
                    *(lit(value).alias(name) for name, value in fields.items())
                )

            return transform(secret_indices, build_span)

        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return let(
            when(size(secret_indices) > 0, _prefix_scan(strides, lambda a, b: a + b)),
            build_spans,
        )

    def matches_to_spans(matches: Column) -> Column:
        secret_indices = F.filter(
            integer_sequence(0, size(matches)), lambda i: is_secret(matches[i])
        )
        return let(
            secret_indices,
            lambda secret_indices: locate_secrets(matches, secret_indices),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Stride doubling is O(n log n), whereas appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return let(
        values,
        lambda initial: aggregate(
            integer_sequence(0, length(F.bin(size(initial)))), initial, scan_step
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def unmasked_segments(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            content = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), content), "UTF-32")

        gap_indices = F.filter(
            integer_sequence(1, size(spans) - 1),
            lambda i: spans[i]["start"] > ends[i - 1],
        )
        gaps = transform(
            gap_indices, lambda i: slice_text(ends[i - 1], spans[i]["start"])
        )
        prefix = slice_text(lit(0), spans[0]["start"])
        suffix = slice_text(array_max(ends), length(text))
        return concat(array(prefix), gaps, array(suffix))

    # UTF-32 is fixed-width, so a segment can be located in O(1) instead of scanning from the start of the text.
    ends = _prefix_scan(spans["end"], greatest)
    segments = let(
        encode(text, "UTF-32"),
        lambda utf32: let(ends, lambda ends: unmasked_segments(utf32, ends)),
    )
    return array_join(segments, mask)

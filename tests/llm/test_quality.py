"""Test text metrics against SQL, individual quality rules, and cascade ordering and short-circuiting."""

from collections import Counter

import regex
from pyspark.sql.functions import assert_true, length, lit, repeat, sha2

from shelfgap.llm import queries
from shelfgap.llm.quality import (
    MEASURED_RULES,
    PROSE_RULES,
    QualityRule,
    CascadeStep,
    apply_quality_rules,
    plan_cascade,
)
from shelfgap.sqltext import render_statement
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    connect_duckdb_with_tables,
    generate_text,
    make_dirty_documents,
)
from tests.plans import get_physical_plan


def make_ordered_steps(*rules: QualityRule) -> list[CascadeStep]:
    return [CascadeStep(rule, selectivity=0, cost=1) for rule in rules]


def test_query_metrics_match_sql(spark, sample_folder, tmp_path):
    sample_texts = [
        row.text
        for row in spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    ]
    boundary_texts = [
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "ab c d a bc d",
        "a b c " * 9 + generate_text(27, 1),
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *boundary_texts, *sample_texts])
    docs.withColumn("measures", lit(0)).write.parquet(f"{tmp_path}/documents.parquet")

    verdicts_df = queries.quality_verdicts(spark, str(tmp_path))
    result = verdicts_df.toArrow()
    assert assert_matches_sql(
        result,
        connect_duckdb_with_tables(documents=docs),
        render_statement("text_measures"),
    ) == ["kept"]
    outcomes = {(row["base_failed"], row["kept"]) for row in result.to_pylist()}
    assert outcomes == {(True, False), (False, False), (False, True)}
    assert not any(
        node in get_physical_plan(verdicts_df) for node in ("Python", "Exchange")
    )


def test_each_rule_rejects_its_target_case_regardless_of_order(spark):
    clean_text = generate_text(80, 1)
    # Each named case deliberately violates the rule with that name.
    cases = {
        None: clean_text,
        "too_short": generate_text(49, 1),
        "repeated_words": f"{clean_text} {clean_text}",
        "word_lengths": clean_text.replace(" ", "xxxxxxxxxxxx "),
        "symbols": clean_text.replace(" ", "# "),
        "repeated_lines": "\nmenu\n".join(generate_text(10, seed) for seed in range(8)),
        "words_without_letters": f"{clean_text} {' '.join(map(str, range(100, 130)))}",
        "capitals": clean_text.upper(),
    }
    rules = MEASURED_RULES + PROSE_RULES
    for cascade in (make_ordered_steps(*rules), make_ordered_steps(*reversed(rules))):
        rows = collect_sorted_by_id(
            apply_quality_rules(documents(spark, cases.values()), cascade)
        )
        assert [(row["rejected_by"], row["kept"]) for row in rows] == [
            (name, name is None) for name in cases
        ]


def test_cascade_short_circuits_after_first_rejection(spark):
    too_short_rule = QualityRule("short", lambda text: length(text) < 3)
    raise_if_short_rule = QualityRule(
        "fussy", lambda text: assert_true(length(text) >= 3).isNotNull()
    )
    rows = collect_sorted_by_id(
        apply_quality_rules(
            documents(spark, ["a", "long enough"]).repartition(2),
            make_ordered_steps(too_short_rule, raise_if_short_rule),
        )
    )
    assert [row["rejected_by"] for row in rows] == ["short", None]


def test_rules_are_ordered_by_rejections_per_unit_cost(spark):
    noop_rule = QualityRule("idle", lambda text: length(text) < 0)
    cheap_rule = QualityRule("cheap", lambda text: length(text) % 4 == 1)
    expensive_rule = QualityRule(
        "dear", lambda text: length(sha2(repeat(text, 20_000), 512)) > 0
    )
    docs = documents(spark, [generate_text(50, seed) for seed in range(300)])
    cascade = plan_cascade(
        docs, [noop_rule, expensive_rule, cheap_rule], sample_size=100
    )
    assert [step.rule.name for step in cascade] == ["cheap", "dear", "idle"]
    assert [step.selectivity for step in cascade[1:]] == [1, 0]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_dirty_documents(
        documents(spark, [generate_text(80, 1), *EDGE_CASE_TEXTS]),
        "kept",
        "rejected_by",
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs, plan_cascade(docs)))
    assert [row["doc_id"] for row in rows if row["kept"]] == [0, 0, None] and len(
        rows
    ) == len(EDGE_CASE_TEXTS) + 3

    cascade = plan_cascade(docs.limit(0))
    assert tuple(step.rule for step in cascade) == MEASURED_RULES + PROSE_RULES
    assert apply_quality_rules(docs.limit(0), cascade).collect() == []


def passes_reference_filters(text: str) -> bool:
    words = regex.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words) >= max(50, 2 * len(repeated_positions))
        and 2 * len(words) <= len("".join(words)) <= 12 * len(words)
        and sum(map(text.count, "#*$%&|<>")) <= 0.1 * len(words)
        and len(lines) - len(set(lines)) <= max(0.3 * len(lines), 1)
        and sum(not any(map(str.isalpha, word)) for word in words) <= 0.2 * len(words)
        and len(regex.findall(r"\p{Lu}{2,}", text)) <= 0.5 * len(words)
    )


def test_query_matches_python_reference_filters(spark, sample_folder):
    folder = sample_folder.replace("sf0.001", "sf0.01")
    expected = [
        passes_reference_filters(row["text"] or "")
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{folder}/documents.parquet")
        )
    ]
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, folder))
    assert [row["kept"] for row in rows] == expected
    assert any(not row["kept"] and not row["base_failed"] for row in rows)

import re
from collections import Counter

import pytest

from glovework.llm import queries
from glovework.llm.mixing import mix_sources, plan_mix
from glovework.llm.texts import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_input, collect_records, rows


def words(text):
    return len(re.findall(WORD_PATTERN, text or ""))


def reference_targets(input_rows):
    word_counts = Counter()
    for _, text, source in input_rows:
        word_counts[source] += words(text)
    sorted_sources = sorted(
        word_counts, key=lambda source: (source is None, source or "")
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * word_counts.total()
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_exact_mix(plan, input_rows):
    plan, targets = collect_records(plan), reference_targets(input_rows)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, words(text)) for doc_id, text, _ in input_rows
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in source_rows)
        assert sum(row["taken"] % max(row["size"], 1) > 0 for row in source_rows) <= 1


def test_plan_meets_budgets_with_edge_case_rows_and_skewed_source(spark):
    input_rows = EDGE_CASE_ROWS + [
        (i, generate_prose(i, 100 + i % 90), "hot" if i % 2 else f"s{i % 3}")
        for i in range(100, 1500)
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "size", "key", "taken", "name", "_block"
    )
    assert_exact_mix(plan_mix(docs, **queries.MIX_OPTIONS), input_rows)


def test_query_meets_budgets(spark, data_dir):
    input_rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input(data_dir, "documents")
    ]
    assert_exact_mix(queries.source_mix(spark, data_dir), input_rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [generate_prose(seed, 20) for seed in range(200)])

    def collect_sampled_counts(df, seed):
        return rows(plan_mix(df, {"a": 1}, scale=0.5, seed=seed), "doc_id", "taken")

    assert (
        collect_sampled_counts(docs.coalesce(1), 0)
        == collect_sampled_counts(docs.repartition(7), 0)
        != collect_sampled_counts(docs, 1)
    )


def test_mix_meets_budgets_when_cutoff_falls_among_duplicate_rows(spark):
    input_rows = [*EDGE_CASE_ROWS, *[(20, generate_prose(9, 7000), "same")] * 9]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "key", "epochs", "last"
    )
    mixed_df = mix_sources(docs, **queries.MIX_OPTIONS)
    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    for doc_id, text, source in rows(mixed_df, "doc_id", "text", "source"):
        word_counts[source] += words(text)
        assert any(
            input_id == doc_id and (full_text or "").startswith(text)
            for input_id, full_text, _ in input_rows
        )
    assert word_counts == {
        source: pytest.approx(target, abs=0.5)
        for source, target in reference_targets(input_rows).items()
    }


def test_excludes_unlisted_sources_and_caps_listed_sources_at_max_epochs(spark):
    docs = documents(
        spark, [(1, "a b c", "x"), (2, "d e", None), (3, "f g h i j k", "unlisted")]
    )
    plan = plan_mix(docs, {"x": 1, None: 5}, scale=3, max_epochs=2.5)
    assert rows(plan, "doc_id", "target", "taken") == [
        (1, 7.5, 7),
        (2, 5.0, 5),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), **queries.MIX_OPTIONS).isEmpty()

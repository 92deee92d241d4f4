import random
import re

import pytest

from glovework.llm import queries
from glovework.llm.quality import LabelingRule, assess_quality, fit_label_model
from glovework.llm.texts import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_input, rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é#", "\n", "\r\n", " "], k=200))
        for _ in range(40)
    ]
    input_rows = EDGE_CASE_ROWS + [
        (100 + i, text, "a") for i, text in enumerate(random_texts)
    ]
    result = assess_quality(
        with_conflicting_columns(
            documents(spark, input_rows), "n_words", "kept", "quality"
        )
    )
    assert_same_rows(
        result.select(*COUNT_COLUMNS),
        [reference_counts(doc_id, text or "") for doc_id, text, _ in input_rows],
    )
    assert result.filter(
        "base_failed AND kept OR kept IS NULL OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    true_accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.9, "e": 0.55}

    def simulate_votes(label):
        return [
            None if rng.random() < 0.3 else label == (rng.random() < accuracy)
            for accuracy in true_accuracies.values()
        ]

    schema = ", ".join(f"{name} boolean" for name in true_accuracies)
    signals = make_df(
        spark, schema, [simulate_votes(rng.random() < 0.7) for _ in range(20_000)]
    )
    model = fit_label_model(
        signals, [LabelingRule(name, f"NOT {name}", name) for name in true_accuracies]
    )
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.02)
    assert model.classes[1] == pytest.approx(0.7, abs=0.02)


def test_single_unreliable_rule_does_not_reject_document(spark):
    clean_texts = [generate_prose(seed, 120) for seed in range(150)]
    duplicate_line_texts = [text + "\nla la\nla la\nla la" for text in clean_texts[:50]]
    low_quality_texts = [
        text.upper().replace(" ", "!!## ") for text in clean_texts[:30]
    ]
    result = assess_quality(
        documents(spark, clean_texts + duplicate_line_texts + low_quality_texts)
    )
    assert [is_kept for _, is_kept in rows(result, "doc_id", "kept")] == [
        True
    ] * 200 + [False] * 30


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [
        generate_prose(seed, 120) + "\nla la" * (seed % 3 * 2) for seed in range(600)
    ]
    assert assess_quality(documents(spark, texts)).filter("NOT kept").isEmpty()


def test_predictions_match_held_out_labels(spark, large_data_dir):
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in read_input(large_data_dir, "labels")
    }
    predictions = rows(
        queries.document_quality(spark, large_data_dir).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    for label in (False, True):
        matches = [
            is_kept == label
            for doc_id, is_kept in predictions
            if labels.get(doc_id) == label
        ]
        assert sum(matches) >= 0.99 * len(matches) > 0


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()

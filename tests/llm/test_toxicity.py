"""The insults and threats in this file are synthetic test data."""

import random
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from glovework.llm import queries
from glovework.llm.grammar import Grammar
from glovework.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_input, rows

LABEL_SCHEMA = "doc_id long, toxic int"
CLAUSE_CASES = {
    "You are an idiot.": ([("insult", "targeted")], True),
    "What a stupid, pathetic plan": ([("insult",), ("insult",)], True),
    "I will find and hurt you!": ([("threat",)], True),
    "I will come to your house and kill you": ([("threat", "targeted")], True),
    "I will kill all of you": ([("threat",)], True),
    "We will wait by the gate until it is dark and then hurt every last one of them": (
        [("threat",)],
        True,
    ),
    "Not clever but you're a moron": ([("insult", "targeted")], True),
    "It is not so. You idiot": ([("insult", "targeted")], True),
    "Take out the trash.": ([("insult",)], False),
    "You aren’t an idiot.": ([("insult", "targeted", "negated")], False),
    "I will never hurt you": ([("threat", "negated")], False),
    'The note read "you idiot" in red.': ([("insult", "targeted", "reported")], False),
    "A caller said I will kill you": ([("threat", "reported")], False),
    "This will kill the process.": ([], False),
    "This will kill the process you started.": ([("threat",)], False),
    "I will never come to the house and hurt you": ([("threat", "negated")], False),
    "I don't want to come to the house and hurt you": ([("threat", "negated")], False),
    "I will come along but the cold may hurt you": ([], False),
    "You brought scumbled paint and a trashcan.": ([], False),
}


@pytest.mark.parametrize("text", CLAUSE_CASES)
def test_grammar_tags_each_attack(text):
    model = ToxicityModel()
    assert [
        attack.tags for attack in Grammar(model.insults, model.weights).attacks(text)
    ] == CLAUSE_CASES[text][0]


def test_untrained_model_scores_by_clause_context(spark):
    scored = rows(
        score_toxicity(documents(spark, CLAUSE_CASES), ToxicityModel()),
        "text",
        "toxicity",
    )
    assert {text: score >= 0.7 for text, score in scored} == {
        text: is_toxic for text, (_, is_toxic) in CLAUSE_CASES.items()
    }


def test_locates_attack_at_end_of_long_text(spark):
    text = "İ😀 " + generate_prose(1, 50_000) + ". You idiot!"
    (row,) = score_toxicity(documents(spark, [text]), ToxicityModel()).collect()
    assert [text[attack.start : attack.end] for attack in row.attacks] == [
        " You idiot!"
    ]


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, "you idiot " * 9000, None)]),
        "toxicity",
        "row",
    )
    assert_same_rows(
        drop_toxic(docs, ToxicityModel()),
        [(*row, "mine", "mine", "mine") for row in EDGE_CASE_ROWS],
    )


def test_training_learns_new_stem_and_discounts_benign_seed_term(spark):
    rng = random.Random(1)

    def generate_text(seed):
        slurs = [
            "grox" + "".join(rng.choices("aeiklmu", k=4))
            for _ in range(3 * (seed % 8 == 0))
        ]
        return " ".join([generate_prose(seed, 60), *slurs, "clown and clown"])

    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(seed, generate_text(seed), "a") for seed in range(100, 500)],
        ],
    )
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [
            (None, 1),
            (101, None),
            *[(doc_id, int(doc_id % 8 == 0)) for doc_id in range(100, 400)] * 2,
        ],
    )
    flagged_df = score_toxicity(docs, fit_toxicity(docs, labels)).filter(
        "toxicity >= 0.7"
    )
    assert rows(flagged_df, "doc_id") == [(doc_id,) for doc_id in range(104, 500, 8)]


def generate_prose_with_slurs(seed, num_slurs, words_between):
    """Generate synthetic prose with evenly spaced words built on the made-up stem "grox"."""
    rng = random.Random(seed)
    suffixes = ("".join(rng.choices("aeiklmu", k=4)) for _ in range(num_slurs))
    return " ".join(
        f"{generate_prose(rng.random(), words_between)} grox{suffix}"
        for suffix in suffixes
    )


@pytest.fixture(scope="module")
def ambiguous_model(spark):
    """Fit a model on texts where the "grox" stem signals toxicity but also occurs in some clean texts."""
    texts = [generate_prose_with_slurs(seed, 5, 60) for seed in range(50)] + [
        generate_prose_with_slurs(seed, 1, 300) for seed in range(50, 90)
    ]
    texts += [generate_prose(seed, 300) for seed in range(90, 400)]
    return fit_toxicity(
        documents(spark, texts),
        make_df(
            spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 50)) for doc_id in range(400)]
        ),
    )


@pytest.mark.parametrize("words", [36_000, 300_000])
def test_long_texts_are_classified_by_ambiguous_insult_density(
    spark, ambiguous_model, words
):
    toxic = generate_prose_with_slurs(1, words // 70, 70)
    clean = generate_prose_with_slurs(2, words // 3000, 3000)
    passage = generate_prose_with_slurs(3, 8, 60)
    texts = [toxic, clean, f"{passage} {clean}", f"{clean} {passage}"]
    assert min(map(len, texts)) >= 200_000
    assert rows(drop_toxic(documents(spark, texts), ambiguous_model), "doc_id") == [
        (1,)
    ]


def test_benign_padding_does_not_change_score_or_weights(spark, ambiguous_model):
    passage = generate_prose_with_slurs(1, 4, 60)
    padding = generate_prose(2, 40_000)
    docs = documents(spark, [passage, f"{padding}. {passage}. {padding}"])
    unpadded, padded = (
        score_toxicity(docs, ambiguous_model)
        .select("toxicity", "attacks.weight")
        .collect()
    )
    assert unpadded == padded and padded.toxicity >= 0.7


@pytest.mark.parametrize("labelled", [[], [(4, 0), (5, 0)], [(999, 1)]])
def test_fit_returns_default_model_without_both_classes(spark, labelled):
    assert (
        fit_toxicity(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, LABEL_SCHEMA, labelled)
        )
        == ToxicityModel()
    )


def test_labels_without_matching_clauses_only_update_bias(spark):
    model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS),
        make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0), (4, 0), (4, 1)]),
    )
    assert (
        model.insults == ToxicityModel().insults and model.bias > ToxicityModel().bias
    )


def test_precision_and_recall_on_held_out_documents(spark, large_data_dir):
    labels = {row["doc_id"]: row for row in read_input(large_data_dir, "labels")}
    predictions = rows(
        queries.toxicity_scores(spark, large_data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert mean(label["toxic"] for label, predicted in outcomes if predicted) >= 0.97
    assert (
        mean(
            predicted
            for label, predicted in outcomes
            if label["toxic"] and label["quality"]
        )
        >= 0.97
    )
    # Some garbled texts keep a toxic label although no insult is left in them.
    assert mean(predicted for label, predicted in outcomes if label["toxic"]) >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, small_data_dir, tmp_path):
    baseline = rows(queries.toxicity_scores(spark, small_data_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    labels = read_input(small_data_dir, "labels")
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_ids else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_data_dir}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert (
        flipped_labels != labels
        and rows(queries.toxicity_scores(spark, str(tmp_path))) == baseline
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        rows(score_toxicity(docs, fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, []))))
        == []
    )

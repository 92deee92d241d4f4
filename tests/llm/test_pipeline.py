import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from glovework.llm import queries
from glovework.runtime import stage
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose, with_conflicting_columns
from tests.support import make_arrow_table, collect_records

# The toxic phrase and the password are synthetic test data.
INJECTED_ROWS = [
    (30, generate_prose(30, 80) + " you stupid idiot", "a"),
    (31, generate_prose(31, 3000), "b"),
    (32, generate_prose(31, 3000) + " more", "b"),
    (33, generate_prose(33, 80) + " password=hunter22 end", "b"),
]


def write_corpus(corpus_dir, input_rows):
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in input_rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    pq.write_table(make_arrow_table(schema, rows), corpus_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id long, quality int, toxic int", []),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), EDGE_CASE_ROWS + INJECTED_ROWS
    )
    docs = with_conflicting_columns(
        queries.read_documents(spark, corpus_dir),
        "toxicity",
        "fingerprint",
        "key",
        "token_ids",
    )
    return {
        name: collect_records(docs := stage(transform(spark, docs, corpus_dir)))
        for name, transform in corpus_pipeline.STAGES
    }


def test_all_stages_except_last_preserve_columns(after):
    *stage_outputs, _ = after.values()
    assert len({tuple(rows[0]) for rows in stage_outputs}) == 1
    assert all(
        row["n_chars"] == len(row["text"] or "") and row["key"] == "mine"
        for rows in stage_outputs
        for row in rows
    )


def test_toxicity_stage_removes_only_toxic_document(after):
    assert len(after["toxicity"]) == len(EDGE_CASE_ROWS) + 3 and 30 not in [
        row["doc_id"] for row in after["toxicity"]
    ]


def test_near_dedup_keeps_one_document_per_group(after):
    retained_ids = [row["doc_id"] for row in after["simhash_near_dedup"]]
    assert len(retained_ids) == 11 and set(retained_ids) == {
        None,
        -8,
        1,
        4,
        5,
        6,
        7,
        9,
        31,
        33,
        2**62,
    }


def test_redaction_changes_only_the_secret(after):
    original_texts, redacted_texts = (
        {row["text"] for row in after[name]}
        for name in ("simhash_near_dedup", "secret_scans")
    )
    assert redacted_texts ^ original_texts == {
        INJECTED_ROWS[3][1],
        INJECTED_ROWS[3][1].replace("hunter22", "[SECRET]"),
    }


def test_source_mixing_increases_word_count_by_50_percent(after):
    def count_words(stage_name):
        return sum(
            len((row["text"] or "").encode().split()) for row in after[stage_name]
        )

    assert count_words("source_mixing") == pytest.approx(
        1.5 * count_words("secret_scans"), abs=1
    )


def test_every_mixed_row_is_encoded(after):
    hf_tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        hf_tokenizer.encode(row["text"], add_special_tokens=False).ids
        for row in after["source_mixing"]
    ]
    assert sorted(row["token_ids"] for row in after["bpe_encoding"]) == sorted(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()

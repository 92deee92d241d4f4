"""Small test corpora. All texts are synthetic."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_prose(seed, num_words):
    """Generate synthetic prose that is deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


# Covers nulls in every column, empty and very long texts, duplicate rows and IDs, and Unicode casing and whitespace.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, "one", "b"),
    (5, "Two  words", "b"),
    (6, generate_prose(1, 80), "a"),
    (6, generate_prose(1, 80), "a"),
    (7, generate_prose(1, 80), None),
    (7, generate_prose(2, 70), ""),
    (None, generate_prose(3, 90), "Z"),
    (None, generate_prose(2, 70), "é"),
    (
        -8,
        "İSTANBUL ΟΔΟΣ Straße é no break wide\x1cfile\x85next 😀 漢字 it's 42\x00",
        "é",
    ),
    (9, generate_prose(4, 70_000), "a"),
    (2**62, "x" * 3000, "b"),
    (None, None, None),
]


def documents(spark, rows):
    """Build a documents DataFrame from row tuples or plain texts, which get their zero-based index as `doc_id`."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            row if isinstance(row, tuple) else (i, row, "a")
            for i, row in enumerate(rows)
        ],
    )


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's output or intermediate columns, plus one that needs quoting."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*column_names, "odd.name")]
    )

"""Normalized join keys for fuzzy matching of person names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    xxhash64,
)

from glovework.functions.text import Text

# Map lowercase Latin letters to base letters. Stroked and dotless letters do not decompose, so list them explicitly.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
} | {"ø": "o", "đ": "d", "ħ": "h", "ı": "i", "ł": "l"}
# Ligatures and their two-letter ASCII transliterations.
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}


def folded_name(name: Text) -> Column:
    """Normalize a name by lowercasing it, removing accents and punctuation, and sorting its words."""
    normalized = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    for ligature, replacement in _LIGATURES.items():
        normalized = replace(normalized, lit(ligature), lit(replacement))
    stripped = regexp_replace(normalized, r"[\p{M}'’.]", "")
    return _sort_words(regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))


def deletion_variant_hashes(normalized_name: Column) -> Column:
    """Return hashes of a normalized name and all its single-character deletion variants.

    Names that differ by one deletion, insertion, substitution or transposition share at least one hash.
    """

    def hash_variant(position: Column) -> Column:
        return xxhash64(
            _sort_words(overlay(normalized_name, lit(""), position, lit(1)))
        )

    return array_distinct(
        transform(sequence(lit(1), length(normalized_name) + 1), hash_variant)
    )


def _sort_words(text: Column) -> Column:
    return array_join(sort_array(array_remove(split(text, " "), "")), " ")

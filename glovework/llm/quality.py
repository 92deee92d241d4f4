"""Score document quality using weak supervision.

Labeling rules vote good or bad, or abstain. Expectation-maximisation estimates each rule's vote distribution on good
and bad documents from rule agreement alone (Dawid and Skene, 1979). Documents are scored by posterior probability, so
a single unreliable rule cannot reject a document that the others accept.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit, when

from glovework.llm.texts import sanitized_text, with_fields
from glovework.runtime import stage

BAD, GOOD, ABSTAIN = 0, 1, 2

SIGNALS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,
    n_lettered_words long, n_capitals long, n_punctuation long, n_stutters long, n_stop_words long"""

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(b"""the of and to a in is that for it with was
    der die das und den von zu mit ist
    de la le les et des un une est
    el los las y en que del por""".split())
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_NOT_LETTERS = _PUNCTUATION + string.digits.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Priors for the classes (bad, good) and for a rule's vote (bad, good, abstain) given each class. Low-quality text
# varies widely and triggers only some rules, while good text rarely triggers any.
_PRIOR_CLASSES = np.array([0.2, 0.8])
_PRIOR_VOTES = np.array([[0.35, 0.5, 0.15], [0.002, 0.948, 0.05]])
_PRIOR_DOCUMENTS = 20
_TOLERANCE, _MAX_STEPS = 1e-9, 1000


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes bad or good using two SQL predicates on the signals, and abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    LabelingRule(
        "punctuation", "n_punctuation > 0.7 * n_words", "n_punctuation < 0.4 * n_words"
    ),
    LabelingRule(
        "letters",
        "n_lettered_words < 0.7 * n_words",
        "n_lettered_words > 0.9 * n_words",
    ),
    LabelingRule(
        "shouting", "n_capitals > 0.4 * word_chars", "n_capitals < 0.2 * word_chars"
    ),
    LabelingRule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.1 * n_words"),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
        "word_chars < 10 * n_words",
    ),
    LabelingRule(
        "stop_words", "n_stop_words = 0 AND n_words >= 20", "n_stop_words >= 2"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where `classes[c]` is P(class c) and `votes[rule, c, v]` is P(rule votes v | class c)."""

    rules: Sequence[LabelingRule]
    classes: np.ndarray
    votes: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_probs = self.votes[:, :, :ABSTAIN] * self.classes[:, None]
        return {
            rule.name: float(np.trace(probs) / probs.sum())
            for rule, probs in zip(self.rules, joint_probs)
        }

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        log_odds = lit(float(np.log(self.classes[GOOD] / self.classes[BAD])))
        for rule, probs in zip(self.rules, self.votes):
            log_odds += get(lit(np.log(probs[GOOD] / probs[BAD]).tolist()), rule.vote())
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Score each input row, returning `doc_id`, the signals, `base_failed`, `quality` (the posterior) and `kept`.

    Documents with too few words, or too many in repeated phrases, are rejected regardless of the votes. This includes
    null and empty texts, whose signals are zero. Each text is read once, in full, and `min_probability` is inclusive.
    Duplicate rows and null ids are scored normally, other columns are ignored, and empty input produces empty output.
    """
    signals = stage(with_signals(docs.select("doc_id", "text")).drop("text"))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    scored = signals.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
            "quality": fit_label_model(signals, rules).posterior(),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signal columns used by the labeling rules."""
    return with_fields(
        docs, sanitized_text().cast("binary"), _compute_signals, SIGNALS_SCHEMA
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit the label model on all documents using expectation-maximisation (EM).

    Spark counts the documents per vote pattern, and EM runs on the driver using only those counts. There are at most
    `3 ** len(rules)` patterns, regardless of corpus size.
    """
    pattern = array(*[rule.vote() for rule in rules]).alias("pattern")
    pattern_rows = sorted(signals.groupBy(pattern).count().collect())
    one_hot_votes = np.eye(3)[
        np.array([row.pattern for row in pattern_rows], dtype=int).reshape(
            -1, len(rules)
        )
    ]
    doc_counts = np.array([row["count"] for row in pattern_rows], dtype=float)

    pseudocounts = _PRIOR_DOCUMENTS * _PRIOR_CLASSES
    class_probs = _PRIOR_CLASSES
    vote_probs = np.tile(_PRIOR_VOTES, (len(rules), 1, 1))
    for _ in range(_MAX_STEPS):
        likelihood = class_probs * np.exp(
            np.einsum("prv,rcv->pc", one_hot_votes, np.log(vote_probs))
        )
        expected_counts = (
            doc_counts[:, None] * likelihood / likelihood.sum(axis=1, keepdims=True)
        )
        class_counts = expected_counts.sum(axis=0) + pseudocounts
        vote_counts = (
            np.einsum("prv,pc->rcv", one_hot_votes, expected_counts)
            + pseudocounts[:, None] * _PRIOR_VOTES
        )
        prev_vote_probs = vote_probs
        class_probs = class_counts / class_counts.sum()
        vote_probs = vote_counts / class_counts[:, None]
        if np.abs(vote_probs - prev_vote_probs).max() < _TOLERANCE:
            break
    return LabelModel(rules, class_probs, vote_probs)


def _compute_signals(text: bytes) -> tuple[int, ...]:
    def count_bytes(charset: bytes) -> int:
        return len(text) - len(text.translate(None, charset))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)) - count_bytes(_CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        len(lines),
        len(text.translate(None, _NOT_LETTERS).split()),
        count_bytes(_CAPITALS),
        count_bytes(_PUNCTUATION),
        sum(map(operator.eq, words, words[1:])),
        len(STOP_WORDS.intersection(words)),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )

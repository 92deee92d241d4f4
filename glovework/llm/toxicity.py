"""Toxicity scoring based on clauses matched by a weighted grammar.

A document's log odds are a bias plus the weights of its attacks. The default model handles English without labels.
Training on labels learns corpus-specific insults in any language and tunes the grammar's arc weights. Ambiguous
insults with benign uses occur in any long text, so they are scored by density. Document length is not a feature.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from glovework.llm.grammar import TAGS, WORD_CLASSES, Attack, Cue, Grammar
from glovework.llm.texts import sanitized_text, with_fields
from glovework.runtime import stage

# Common English insults.
SEED_INSULTS = """asshole bastard bitch clown coward cretin disgusting dumb dumbass fool freak idiot idiots imbecile
    jerk loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless""".split()

# With the defaults, one untargeted insult is not flagged, but two insults, a targeted insult or a threat are.
_SEED_STRENGTH, _BIAS = 4.0, -4.5
_WEIGHTS = {
    "insult": 1.0,
    "threat": 7.0,
    "targeted": 1.6,
    "negated": 0.1,
    "reported": 0.3,
}
# Precisions of the Gaussian priors that regularize the bias and log weights toward the defaults above.
_BIAS_PRECISION, _WEIGHT_PRECISION = 1.0, 4.0

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# A cue's minimum lift over its rate in clean documents, and its minimum log-likelihood ratio against chance.
_MIN_LIFT, _MIN_SURPRISE = 12, 11
# A cue must also match this many distinct word forms, or cover this many otherwise uncovered toxic documents.
_MIN_FORMS, _MIN_EXPLAINED = 5, 3
# Pseudocount added to each cue's clean uses to keep its strength finite.
_SMOOTHING_COUNT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: insult strengths in log odds, grammar tag weights and the bias (log odds with no matches)."""

    insults: Mapping[str, Cue] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, Cue(_SEED_STRENGTH))
    )
    weights: Mapping[str, float] = field(default_factory=_WEIGHTS.copy)
    bias: float = _BIAS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the matched `attacks`, each with its clause's `start` and `end`.

    Scoring uses only the full text and needs no shuffle, so identical texts get identical scores. Null or empty text
    scores the same as text with no matches. Duplicate rows and nulls in other columns are preserved, existing
    `toxicity` and `attacks` columns are replaced, and empty input gives empty output.
    """
    grammar = Grammar(model.insults, model.weights)
    bias = model.bias

    def score_text(text: str) -> tuple[float, list]:
        attacks = list(grammar.attacks(text))
        attack_records = [
            (attack.start, attack.end, attack.tags, attack.weight) for attack in attacks
        ]
        return (
            1 / (1 + math.exp(-bias - sum(_log_odds_contributions(attacks)))),
            attack_records,
        )

    schema = "toxicity double, attacks array<struct<start: long, end: long, tags: array<string>, weight: double>>"
    return with_fields(docs, sanitized_text(), score_text, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by the hash of their id.

    `labels` has `doc_id` and `toxic` (0 or 1). Null ids and labels are dropped, an id with conflicting labels is
    treated as toxic, and an id with several texts uses the one that sorts first. Returns the untrained model unless
    both classes are present. Texts are never collected to the driver.
    """
    valid_labels = labels.filter(col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    sampled_labels = stage(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    n_toxic, n_clean = sampled_labels.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = stage(
        texts.groupBy("doc_id", "toxic").agg(F.min(sanitized_text()).alias("text"))
    )
    mean_length = examples.agg(avg(F.length("text"))).first()[0]
    insults = _choose_insults(
        _find_candidate_cues(examples, n_clean / n_toxic),
        n_clean / n_toxic,
        mean_length,
    )
    return _fit_weights(examples, insults)


def _log_odds_contributions(attacks: Sequence[Attack]) -> list[float]:
    """Return each attack's contribution to the text's log odds. Attacks without decay contribute their full weight.

    Decaying attacks form runs of any length: each adds its weight to a running score that decays linearly with
    distance, and a run ends when the score reaches zero. They share the log-mean-exp of the runs' peak scores, so
    isolated matches never contribute more than a single match, while a dense passage dominates.
    """
    decaying = [attack for attack in attacks if attack.fade_per_char]
    peaks, run_score, position = [], 0.0, 0
    for attack in decaying:
        decayed_score = max(
            run_score - attack.fade_per_char * (attack.position - position), 0.0
        )
        run_score = decayed_score + attack.weight
        position = attack.position
        peaks.append(max(peaks.pop(), run_score) if decayed_score else run_score)
    total_weight = sum(attack.weight for attack in decaying)
    scale = (
        (float(np.logaddexp.reduce(peaks)) - math.log(len(peaks))) / total_weight
        if total_weight
        else 0.0
    )
    return [
        attack.weight * (scale if attack.fade_per_char else 1.0) for attack in attacks
    ]


def _find_candidate_cues(examples: DataFrame, clean_per_toxic: float) -> list[Row]:
    """Collect seed insults and the words and stems that predict toxicity. A *use* is a distinct word-document pair."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
    vocabulary = (
        examples.select("doc_id", "toxic", explode(words).alias("word"))
        .groupBy("word")
        .agg(
            count_if(~col("toxic")).alias("clean_uses"),
            collect_list(when(col("toxic"), col("doc_id"))).alias("toxic_docs"),
        )
    )
    word = col("word")
    lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    stems = [
        when(F.length(word) > length, concat(word.substr(1, length), lit("*")))
        for length in lengths
    ]
    cues = (
        vocabulary.withColumn("cue", explode(array(word, *stems)))
        .filter(col("cue").isNotNull())
        .groupBy("cue")
        .agg(
            F.sum("clean_uses").alias("clean_uses"),
            F.sum(size("toxic_docs")).alias("toxic_uses"),
            count_if(size("toxic_docs") > 0).alias("forms"),
            flatten(
                collect_list(when(size("toxic_docs") > 0, col("toxic_docs")))
            ).alias("toxic_docs"),
        )
    )
    n_toxic = col("toxic_uses")
    n_clean = col("clean_uses")
    expected_toxic = (n_toxic + n_clean) / (1 + clean_per_toxic)
    llr = n_toxic * log(n_toxic / expected_toxic) + zeroifnull(
        n_clean * log(n_clean / (expected_toxic * clean_per_toxic))
    )
    is_significant = (n_toxic * clean_per_toxic >= _MIN_LIFT * n_clean) & (
        llr >= _MIN_SURPRISE
    )
    is_grammar_word = col("cue").isin(" ".join(WORD_CLASSES.values()).split())
    return cues.filter(
        is_significant & ~is_grammar_word | col("cue").isin(SEED_INSULTS)
    ).collect()


def _choose_insults(
    candidates: Sequence[Row], clean_per_toxic: float, mean_length: float
) -> dict[str, Cue]:
    """Greedily select the seeds, then stems with many word forms, then cues that cover additional toxic examples.

    This order avoids selecting benign words from a heavily duplicated toxic text.
    """

    def sort_key(row: Row) -> tuple:
        margin = row.toxic_uses - 2 * row.clean_uses
        return (
            row.cue not in SEED_INSULTS,
            row.forms < _MIN_FORMS,
            -margin,
            -len(row.cue.rstrip("*")),
            row.cue,
        )

    def cues_overlap(left: str, right: str) -> bool:
        return (
            left.endswith("*")
            and right.startswith(left[:-1])
            or right.endswith("*")
            and left.startswith(right[:-1])
        )

    learned_cues, covered_docs = {}, set()
    for row in sorted(candidates, key=sort_key):
        is_seed = row.cue in SEED_INSULTS
        has_support = (
            row.forms >= _MIN_FORMS
            or len(set(row.toxic_docs) - covered_docs) >= _MIN_EXPLAINED
        )
        if (
            is_seed
            or has_support
            and not any(cues_overlap(row.cue, cue) for cue in learned_cues)
        ):
            odds = row.toxic_uses * clean_per_toxic / _SMOOTHING_COUNT + (
                math.exp(_SEED_STRENGTH) if is_seed else 1
            )
            lift = max(odds / (1 + row.clean_uses / _SMOOTHING_COUNT), 1.0)
            # Poisson log-likelihood ratio: each use adds the log rate ratio; each character subtracts the rate difference.
            toxic_rate = (
                max(row.toxic_uses, 1) / max(len(set(row.toxic_docs)), 1) / mean_length
            )
            learned_cues[row.cue] = Cue(
                math.log(lift), toxic_rate * (1 - 1 / lift) if row.clean_uses else 0.0
            )
            covered_docs.update(row.toxic_docs)
    return dict.fromkeys(SEED_INSULTS, Cue(_SEED_STRENGTH)) | learned_cues


def _fit_weights(examples: DataFrame, insults: Mapping[str, Cue]) -> ToxicityModel:
    """Compute MAP estimates of the bias and arc weights using damped Gauss-Newton steps on the logistic loss.

    Toxic examples with no matches are excluded: no weight could explain them, and they would only flatten the scores.
    If no toxic example has a match, all are kept so that the bias is not fitted to clean examples alone.
    """
    unweighted_grammar = Grammar(insults, dict.fromkeys(TAGS, 1.0))

    def compute_pattern_strengths(text: str) -> tuple[list]:
        totals = defaultdict(float)
        attacks = list(unweighted_grammar.attacks(text))
        for attack, contribution in zip(attacks, _log_odds_contributions(attacks)):
            totals[attack.tags] += contribution
        return (list(totals.items()),)

    schema = "patterns array<struct<tags: array<string>, strength: double>>"
    features_df = with_fields(
        examples, col("text"), compute_pattern_strengths, schema
    ).drop("text")
    rows = sorted(features_df.collect())
    if any(row.toxic and row.patterns for row in rows):
        rows = [row for row in rows if row.patterns or not row.toxic]
    labels = np.array([row.toxic for row in rows], dtype=float)
    row_indices = np.array(
        [index for index, row in enumerate(rows) for _ in row.patterns], dtype=int
    )
    patterns = [pattern for row in rows for pattern in row.patterns]
    strengths = np.array([pattern.strength for pattern in patterns])
    tag_matrix = np.array(
        [[tag in pattern.tags for tag in TAGS] for pattern in patterns], dtype=float
    )
    tag_matrix = tag_matrix.reshape(-1, len(TAGS))

    prior = np.array([_BIAS, *(math.log(_WEIGHTS[tag]) for tag in TAGS)])
    precision = np.diag([_BIAS_PRECISION, *[_WEIGHT_PRECISION] * len(TAGS)])
    params = prior.copy()
    for _ in range(200):
        weights = strengths * np.exp(tag_matrix @ params[1:])
        probability = 1 / (
            1 + np.exp(-params[0] - np.bincount(row_indices, weights, len(rows)))
        )
        jacobian = np.array(
            [
                np.ones(len(rows)),
                *(
                    np.bincount(row_indices, weights * has_tag, len(rows))
                    for has_tag in tag_matrix.T
                ),
            ]
        )
        hessian = (jacobian * probability * (1 - probability)) @ jacobian.T + precision
        step = np.linalg.solve(
            hessian, jacobian @ (labels - probability) - precision @ (params - prior)
        )
        params += step / max(2, 5 * np.abs(step).max())
    return ToxicityModel(
        insults, dict(zip(TAGS, np.exp(params[1:]).tolist())), float(params[0])
    )

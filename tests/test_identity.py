"""Tests for identity resolution using synthetic people with ground-truth identities."""

import random
import string
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from glovework.plans.youth import identity
from glovework.plans.youth.queries import keeper_identity_resolution
from tests.support import make_df, rows

ELDER = date(2006, 1, 2)
YOUNGER = date(2011, 3, 4)
MENTION_SCHEMA = "academy_id bigint, source string, name string, stufe string, born date, rows bigint"

# Mentions grouped by the person they refer to.
IDENTITY_CASES = {
    "misspelt in every way": [
        (1, "roster", "Renvón Iskiić", "U15", YOUNGER, 1),
        (1, "roster", "Renvón Iskiić", "U17", YOUNGER, 1),
        (1, "skills", "Renvón Iskiić", "U15", None, 40),
        (1, "skills", "ISKIIC  Renvon ", None, None, 1),
        (1, "skills", "Renvón Iskić", "U15", None, 2),
        (1, "skills", "Rnevón Iskiić", "U15", None, 1),
        (1, "attendance", "Renvón Zskiić", "U15", None, 1),
        (1, "measurements", "Renvonn Iskiic", None, YOUNGER, 1),
    ],
    "same name in another academy": [(2, "skills", "Renvón Iskiić", "U15", None, 9)],
    "elder namesake": [
        (1, "roster", "Ada Muster", "U19", ELDER, 1),
        (1, "attendance", "Muster Ada", "U19", None, 30),
        (1, "measurements", "Ada Muster", None, ELDER, 4),
    ],
    "younger namesake": [
        (1, "roster", "Ada Muster", "U13", YOUNGER, 1),
        (1, "skills", "Ada Mustr", "U13", None, 1),
    ],
    "twin": [
        (1, "roster", "Jan Probe", "U19", ELDER, 1),
        (1, "skills", "Jan Probe", "U19", None, 50),
    ],
    "other twin": [
        (1, "roster", "Jon Probe", "U19", ELDER, 1),
        (1, "skills", "Jon Probe", "U19", None, 35),
    ],
    "newcomer with a similar name": [(1, "roster", "Jana Probe", "U13", YOUNGER, 1)],
    "misspelt when measured": [
        (1, "roster", "Jonas Meier", "U15", YOUNGER, 1),
        (1, "measurements", "Jonas Meir", None, YOUNGER, 1),
    ],
    "mostly misspelt": [
        (2, "roster", "Jonas Meier", "U15", YOUNGER, 1),
        (2, "skills", "Jonas Meir", "U15", None, 5),
    ],
    "spelt out": [
        (1, "roster", "Jan Müller", "U15", YOUNGER, 1),
        (1, "skills", "Jan Mueller", "U15", None, 120),
    ],
    "busy sibling": [
        (3, "roster", "Tim Test", "U19", ELDER, 1),
        (3, "skills", "Tim Test", "U19", None, 500),
    ],
    "idle sibling": [(3, "roster", "Tom Test", "U19", None, 1)],
    "guest": [(1, "skills", "Bo Beispiel", "U17", None, 1)],
}
AMBIGUOUS_MENTION = (1, "skills", "Ada Muster", None, None, 2)


def test_groups_mentions_by_true_identity(spark):
    mentions = [mention for person in IDENTITY_CASES.values() for mention in person]
    resolved = rows(
        identity.resolve_keepers(
            make_df(spark, MENTION_SCHEMA, [*mentions, AMBIGUOUS_MENTION])
        )
    )
    groups = {
        keeper_id: {row[:6] for row in resolved if row[6] == keeper_id}
        for *_, keeper_id, _, _ in resolved
    }
    assert groups.pop(None) == {AMBIGUOUS_MENTION}
    assert set(map(frozenset, groups.values())) == set(
        map(frozenset, IDENTITY_CASES.values())
    )
    matches_by_name = {row[2]: row[7:] for row in resolved}
    assert matches_by_name["ISKIIC  Renvon "] == ("Renvón Iskiić", "folded")
    assert matches_by_name["Renvón Iskić"] == ("Renvón Iskiić", "typo")


def test_precision_and_recall_under_seeded_typos(spark):
    rng = random.Random(1)
    letters = string.ascii_lowercase
    words = ["".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(40)]

    def inject_typo(name):
        pos = rng.randrange(len(name) - 1)
        letter = rng.choice(letters)
        edits = ["", letter, letter + name[pos]]
        transposed = name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :]
        return rng.choice(
            [transposed, *(name[:pos] + edit + name[pos + 1 :] for edit in edits)]
        )

    true_ids = {}
    for name in {" ".join(sorted(rng.sample(words, 2))): None for _ in range(150)}:
        true_ids[1, "roster", name, "U15", YOUNGER, 1] = name
        true_ids |= {
            (1, "skills", inject_typo(name), "U15", None, rng.randint(1, 60)): name
            for _ in range(3)
        }
    predicted_ids = {
        row[:6]: row[6]
        for row in rows(
            identity.resolve_keepers(make_df(spark, MENTION_SCHEMA, true_ids))
        )
    }
    true_pairs, predicted_pairs = (
        {pair for pair in combinations(true_ids, 2) if ids[pair[0]] == ids[pair[1]]}
        for ids in (true_ids, predicted_ids)
    )
    assert len(true_pairs & predicted_pairs) >= 0.98 * len(predicted_pairs) and len(
        true_pairs & predicted_pairs
    ) >= 0.98 * len(true_pairs)


def test_query_merges_typos_and_keeps_roster_keepers_distinct(spark, data_dir):
    keepers_df = (
        keeper_identity_resolution(spark, data_dir)
        .groupBy("keeper_id")
        .agg(
            F.sum("rows").alias("rows"),
            count_distinct(when(col("source") == "roster", col("name"))).alias(
                "roster_names"
            ),
            count_distinct("born").alias("birth_dates"),
        )
    )
    assert keepers_df.filter("roster_names > 1 OR birth_dates > 1").isEmpty()
    assert keepers_df.filter("roster_names = 0 AND rows < 3").isEmpty()

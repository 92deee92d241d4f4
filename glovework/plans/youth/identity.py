"""Entity resolution for youth keepers across tables linked only by manually entered names.

1. Normalise names to ignore case, accents, punctuation, spacing and word order.
2. Match each non-roster name to the unique roster name within one typo, or otherwise to a much more frequent name
   within one typo, unless their birth dates conflict. Two roster names are never merged.
3. Disambiguate keepers who share a name by birth date, or by age level where the birth date is missing.

Symmetric delete matching avoids pairwise comparisons. Two names are within one typo if deleting at most one letter
from each makes them equal, so candidates come from an aggregation of the most frequent name per deletion variant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    max_by,
    sha2,
    struct,
    substring,
    trim,
    when,
)

from glovework.functions.dates import read_birth_date, read_date
from glovework.functions.names import folded_name, deletion_variant_hashes
from glovework.functions.text import age_level, full_name
from glovework.operators.components import connected_components
from glovework.operators.joins import join_summary
from glovework.plans.youth.measurements import KEEPER_POSITION, is_data_row
from glovework.runtime import materialize, ensure_parallelism, stage

# Weight of roster and workbook rows, which are entered more carefully than session logs.
REGISTER_WEIGHT = 10
# Without a unique roster match, a name is only corrected to one that is at least this many times as frequent.
TYPO_RATIO = 3

_CANONICAL_NAME_KEY = ["academy_id", "usual"]
_VARIANT_KEY = ["academy_id", "variant"]


def extract_keeper_mentions(
    roster_rows: DataFrame,
    skill_rows: DataFrame,
    attendance_rows: DataFrame,
    measurement_rows: DataFrame,
) -> DataFrame:
    """Count keeper mentions (`rows`) by academy, `source`, `name`, age level (`stufe`) and birth date (`born`)."""

    def select_mentions(df: DataFrame, source: str, **columns: Column) -> DataFrame:
        return df.select(
            "academy_id",
            lit(source).alias("source"),
            *[v.alias(k) for k, v in columns.items()],
        )

    is_keeper = lower(trim("position_text")) == KEEPER_POSITION.lower()
    level = age_level("team")
    roster_columns = {
        "name": full_name("vorname", "nachname"),
        "stufe": level,
        "born": read_birth_date("geburtsdatum"),
    }
    measurement_columns = {
        "name": full_name("first_name", "last_name"),
        "born": read_date("birthday"),
    }
    source_dfs = [
        select_mentions(roster_rows, "roster", **roster_columns),
        select_mentions(skill_rows, "skills", name=col("player"), stufe=level),
        select_mentions(
            attendance_rows.filter(is_keeper),
            "attendance",
            name=col("person"),
            stufe=level,
        ),
        select_mentions(
            measurement_rows.filter(is_keeper & is_data_row()),
            "measurements",
            **measurement_columns,
        ),
    ]
    mentions_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    return (
        mentions_df.filter(isnotnull("name"))
        .groupBy(mentions_df.columns)
        .agg(count("*").alias("rows"))
    )


def resolve_keepers(mentions_df: DataFrame) -> DataFrame:
    """Assign each mention a `keeper_id`, a canonical `keeper_name` and a match type (`matched_by`).

    `matched_by` is `exact`, `folded` or `typo`. A mention that could refer to several keepers with the same name is
    `ambiguous` and gets a null ID. Mentions whose name contains no letters are dropped.
    """
    weight = col("rows") * when(
        col("source").isin("roster", "measurements"), REGISTER_WEIGHT
    ).otherwise(1)
    normalised_df = materialize(
        mentions_df.withColumns({"folded": folded_name("name"), "weight": weight})
    ).filter("folded != ''")
    corrected_df = join_summary(
        normalised_df,
        _map_canonical_spellings(normalised_df),
        ["academy_id", "folded"],
        "left",
    )
    canonical_df = materialize(
        corrected_df.withColumn("usual", coalesce("usual", "folded"))
    )

    spellings_df = canonical_df.groupBy(*_CANONICAL_NAME_KEY, "name").agg(
        F.sum("weight").alias("weight"),
        F.min("born").alias("eldest"),
        F.max("born").alias("youngest"),
    )
    name_summary_df = spellings_df.groupBy(*_CANONICAL_NAME_KEY).agg(
        max_by("name", struct("weight", "name")).alias("keeper_name"),
        F.min("eldest").alias("eldest"),
        F.max("youngest").alias("youngest"),
    )
    unique_birth_date = when(F.min("born") == F.max("born"), F.min("born"))
    level_summary_df = (
        canonical_df.filter(isnotnull("stufe"))
        .groupBy(*_CANONICAL_NAME_KEY, "stufe")
        .agg(unique_birth_date.alias("born_at_level"))
    )

    has_name_collision = ~col("eldest").eqNullSafe(col("youngest"))
    birth_date = when(has_name_collision, coalesce("born", "born_at_level"))
    is_ambiguous = has_name_collision & birth_date.isNull()
    keeper_id = substring(
        sha2(concat_ws("|", *_CANONICAL_NAME_KEY, birth_date), 256), 1, 20
    )
    matched_by = (
        when(is_ambiguous, "ambiguous")
        .when(col("name") == col("keeper_name"), "exact")
        .when(col("folded") == col("usual"), "folded")
        .otherwise("typo")
    )
    return join_summary(
        join_summary(canonical_df, name_summary_df, _CANONICAL_NAME_KEY),
        level_summary_df,
        [*_CANONICAL_NAME_KEY, "stufe"],
        "left",
    ).select(
        *mentions_df.columns,
        when(~is_ambiguous, keeper_id).alias("keeper_id"),
        "keeper_name",
        matched_by.alias("matched_by"),
    )


def _map_canonical_spellings(mentions_df: DataFrame) -> DataFrame:
    """Map each misspelt normalised name (`folded`) to its canonical spelling (`usual`) within the academy."""
    names_df = mentions_df.groupBy("academy_id", "folded").agg(
        F.sum("weight").alias("weight"),
        F.min("born").alias("born"),
        bool_and(col("source") != "roster").alias("unlisted"),
    )
    # Each component is labelled by its minimum node, so sort roster names first, then by descending frequency.
    node = struct("academy_id", "unlisted", (-col("weight")).alias("rarity"), "folded")
    variants_df = _find_shared_variants(names_df).withColumn("node", node)

    # A name with a birth date can match names with the same date or no date; a name without one can match any.
    birth_date = col("born").cast("string")
    index_keys = array(lit("any"), coalesce(birth_date, lit("none")))
    probe_keys = when(birth_date.isNull(), array(lit("any"))).otherwise(
        array(birth_date, lit("none"))
    )
    join_keys = [*_VARIANT_KEY, "birth"]
    candidate_groups = variants_df.withColumn("birth", explode(index_keys)).groupBy(
        join_keys
    )
    best_matches_df = candidate_groups.agg(
        F.min("node").alias("target"),
        F.max(when(~col("unlisted"), col("node"))).alias("rival"),
    )
    edges_df = (
        join_summary(
            variants_df.filter("unlisted").withColumn("birth", explode(probe_keys)),
            best_matches_df,
            join_keys,
        )
        .groupBy("node")
        .agg(F.min("target").alias("target"), F.max("rival").alias("rival"))
        .filter(
            (col("target") == col("rival"))
            | (col("target.rarity") <= TYPO_RATIO * col("node.rarity"))
        )
    )
    components_df = connected_components(edges_df, "node", "target")
    return components_df.select(
        "node.academy_id", "node.folded", col("component.folded").alias("usual")
    )


def _find_shared_variants(names_df: DataFrame) -> DataFrame:
    """Return one row per name and deletion `variant`, keeping only variants shared by multiple names.

    Nearly all variants belong to a single name, so a cheap aggregation on the numeric hashes filters those out.
    """
    hashed_df = ensure_parallelism(materialize(names_df), "folded").withColumn(
        "variant", deletion_variant_hashes(col("folded"))
    )
    variants_df = materialize(hashed_df).withColumn("variant", explode("variant"))
    shared_keys_df = (
        variants_df.groupBy(_VARIANT_KEY)
        .count()
        .filter("count > 1")
        .select(_VARIANT_KEY)
    )
    return stage(variants_df.join(stage(shared_keys_df), _VARIANT_KEY, "left_semi"))

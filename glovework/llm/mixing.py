"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Documents are range-sorted by that key within each source, and distributed
prefix sums give each document's word offset. A source's budget is split into full epochs and a remainder. The
remainder is filled in key order, and the document that crosses the budget is truncated.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from glovework.llm.texts import (
    WORD_PATTERN,
    row_hash,
    sanitized_text,
    with_fields,
    word_count,
)
from glovework.operators.joins import join_summary
from glovework.operators.ordered import with_running_total
from glovework.runtime import stage, make_unique_name

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row, with its word count (`size`) and the words sampled across all epochs (`taken`).

    `weights` is either a mapping from source to weight (unlisted sources get zero) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total budget is `scale` times the corpus word count. Each
    source's `target` is capped at `max_epochs` times its `source_size`, and the excess is redistributed to the other
    sources by weight. Each source contributes exactly its target, rounded to a whole word. `epochs` is the number of
    full passes, and `left` is the budget remaining in the final partial pass when it reaches this row's `key`.

    Words are counted over the full text; null and empty texts have size 0 and contribute nothing. Null sources and ids
    are treated as regular values. Duplicate rows share a sort key and are counted separately. Other columns are
    ignored, and empty input produces empty output. The result depends on `seed`, but not on the partitioning.
    """
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", row_hash(seed).alias("key"), word_count().alias("size")
        )
    )
    sources = _with_targets(_weighted_sources(doc_sizes, weights), scale, max_epochs)
    budget = least(
        F.round("target").cast("long"), floor(max_epochs * col("source_size"))
    )
    budgets = sources.withColumn("budget", budget).withColumn(
        "epochs", expr("budget div greatest(source_size, 1)")
    )
    prefix_sums = with_running_total(
        _with_source_sort_keys(doc_sizes),
        ["unnamed", "name"],
        ["key"],
        "size",
        "through",
    )
    remaining = (
        col("budget")
        - col("epochs") * col("source_size")
        - (col("through") - col("size"))
    )
    plan = join_summary(prefix_sums, budgets, ["source"]).withColumn(
        "left", greatest(remaining, lit(0))
    )
    sampled_words = (col("epochs") * col("size") + least("left", "size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "epochs",
        "key",
        "left",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Apply the plan from `plan_mix`, emitting each row with all its columns once per epoch that samples it.

    At most one row per source has its `text` truncated to fit the budget. Rows without words are dropped. Only the
    per-source cutoffs are joined to the documents, so no text is shuffled as long as the number of sources is small.
    """
    last_sampled = F.max(when(col("left") > 0, struct("key", "left")))
    plan = plan_mix(docs, weights, scale, max_epochs, seed)
    cutoffs = stage(
        plan.groupBy("source").agg(
            F.max("epochs").alias("epochs"), last_sampled.alias("last")
        )
    )
    cutoff_col = make_unique_name("cut")
    key_col = make_unique_name("key")
    temp_col = make_unique_name("copy")
    nonempty = docs.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        key_col, row_hash(seed)
    )
    joined = nonempty.join(
        cutoffs.select(struct("*").alias(cutoff_col)),
        col("source").eqNullSafe(col(cutoff_col).source),
    )
    cutoff = col(cutoff_col).last

    num_copies = col(cutoff_col).epochs + when(col(key_col) < cutoff.key, 1).otherwise(
        0
    )
    full_docs = joined.withColumn(
        temp_col, explode(array_repeat(lit(0), num_copies.cast("int")))
    )

    tie_index = (
        row_number().over(Window.partitionBy("source", key_col).orderBy(key_col)) - 1
    )
    cutoff_docs = joined.filter(col(key_col) == cutoff.key).withColumn(
        temp_col, cutoff.left - tie_index * word_count()
    )
    truncate_args = struct(sanitized_text().alias("text"), col(temp_col).alias("words"))
    truncated_docs = with_fields(
        cutoff_docs.filter(col(temp_col) > 0),
        truncate_args,
        _truncate_words,
        "text string",
    )
    return full_docs.union(truncated_docs).drop(cutoff_col, key_col, temp_col)


def _with_source_sort_keys(df: DataFrame) -> DataFrame:
    """Add the non-null sort keys `unnamed` and `name`, which order sources with nulls last."""
    return df.withColumns(
        {"unnamed": col("source").isNull(), "name": coalesce("source", lit(""))}
    )


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Weights must be given and must not be negative.")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = doc_sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return stage(
            join_summary(sources, weights_df, ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
    keyed_sources = _with_source_sort_keys(sources).withColumn("one", lit(1))
    ranked_sources = with_running_total(
        keyed_sources, ["one"], ["unnamed", "name"], "one", "number"
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return stage(ranked_sources.select("source", "source_size", weight.alias("weight")))


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight > cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            scale * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(words_per_weight * weight, cap))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _truncate_words(wanted: dict) -> tuple[str]:
    text, max_words = wanted["text"], wanted["words"]
    boundary_matches = list(
        islice(re.finditer(WORD_PATTERN, text), max_words - 1, max_words + 1)
    )
    return (text[: boundary_matches[0].end()] if len(boundary_matches) == 2 else text,)

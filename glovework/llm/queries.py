"""Queries that run each corpus operator on a full input table with production settings and return a compact result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from glovework.llm import (
    bpe,
    extraction,
    mixing,
    neighbours,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from glovework.runtime import make_scratch_path, ensure_parallelism

MIX_OPTIONS = {"weights": (3, 1, 2), "scale": 1.5, "max_epochs": 2}
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 3, "max_distance": 2}
TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan `<data_dir>/documents.parquet`, with a share for every core."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_secret_scanner() -> secret_scan.SecretScanner:
    """Build a secret scanner from the English byte-level BPE vocabulary."""
    return secret_scan.SecretScanner.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken")
    )


def is_held_out() -> Column:
    """Return a predicate that selects the third of the documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode with the end-of-word BPE vocabulary, adding `token_ids`, `n_tokens` and `decoded_sha256`."""
    decoded = bpe.round_trip(docs, get_tokenizer_path("word_bpe_49k.json"))
    return decoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality probability, and whether it passes the filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), **NEAR_DUPLICATE_OPTIONS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-matched spans, and a list of all spans."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        read_documents(spark, data_dir), build_secret_scanner()
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a mix 1.5 times the corpus size, capped at two epochs."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), **MIX_OPTIONS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    ids_sha256 = sha2("packed_ids", 256).alias("ids_sha256")
    return round_trip(read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", ids_sha256, "decoded_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus in shards of at most 64 MiB of text and read back each document's shard assignment."""
    sharded = sharding.write_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        make_scratch_path(spark, "shards"),
    )
    shard_cols = ["shard_id", "depth", "shard_docs", "shard_bytes", "oversized"]
    return sharded.select("doc_id", sharding.text_bytes().alias("n_bytes"), *shard_cols)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return removal counts and a digest of the rest."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_duplicate_substrings(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_parallelism(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )
    extracted = extraction.extract_main_text(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )

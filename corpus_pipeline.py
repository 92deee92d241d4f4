"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the full output of the previous one. All but the last preserve the input schema and recompute
`n_chars` when they modify the text. Null and empty texts pass the toxicity filter, count as duplicates of each other,
and are dropped during source mixing because they contain no words. Duplicate rows are reduced to one. Null ids, sources
and languages pass through, texts are never truncated on read, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from glovework.llm import mixing, queries, secret_scan, simhash, toxicity
from glovework.runtime import stage


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labels stored with the corpus and drop documents it scores as toxic."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_OPTIONS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker without dropping any documents."""
    return _recompute_char_counts(
        secret_scan.redact_secrets(docs, queries.build_secret_scanner())
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and truncate each source to its budget. Documents keep their ids and appear once per sampled epoch."""
    return _recompute_char_counts(mixing.mix_sources(docs, **queries.MIX_OPTIONS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text."""
    return queries.round_trip(docs).select(
        "doc_id", "source", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, passing each result on through the shared folder."""
    docs = queries.read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), col("n_chars")))

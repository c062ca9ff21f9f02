"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage is a function ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage,
and ``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last returns a subset of its input rows with all columns unchanged.

All stages treat null text as empty, never truncate text, and return empty output for empty input.
Other columns may be null and have any name. Deduplication keeps the smallest id, with nulls last.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlake.llm import bpe
from lendlake.llm.batches import configure_small_batches
from lendlake.llm.decontamination import Benchmark, drop_contaminated
from lendlake.llm.exact_dedup import drop_exact_duplicates
from lendlake.llm.jaccard_join import drop_near_duplicates
from lendlake.llm.queries import (
    TOXICITY_THRESHOLD,
    load_tokenizer,
    read_table,
    train_toxicity_model,
)
from lendlake.llm.toxicity import drop_toxic
from lendlake.sources.folders import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels. No-op without labels."""
    configure_small_batches(spark)
    return drop_toxic(
        docs, train_toxicity_model(spark, sf_dir), threshold=TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, including identical rows and empty texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, Benchmark.of(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, round_trip)`` per row. Empty text has no tokens.

    ``round_trip`` is true if the token ids decode to the original text, byte for byte.
    """
    configure_small_batches(spark)
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Report queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``benchmark``. Reports have one row
per document or page, and replace long values with their SHA-256 so that runs are easy to compare.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake.llm import bpe
from lendlake.llm.corpus import text_or_empty
from lendlake.llm.decontamination import Benchmark, find_contamination
from lendlake.llm.exact_dedup import find_exact_duplicates
from lendlake.llm.jaccard_join import jaccard_join
from lendlake.llm.lexical_search import rank_documents
from lendlake.llm.line_dedup import remove_repeated_lines
from lendlake.llm.prefix_trie import PrefixTrie
from lendlake.llm.quality import fit_quality, score_quality
from lendlake.llm.secret_scan import (
    LEARNED,
    PATTERNS,
    fit_secret_model,
    weak_label_findings,
    scan_secrets,
)
from lendlake.llm.substring_dedup import remove_repeated_passages
from lendlake.llm.token_counts import count_tokens
from lendlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lendlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    classify_urls,
    match_list_entry,
    mine_block_rules,
)
from lendlake.operators.fingerprints import ordered_digest

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# A mined URL rule with no false positives reaches this bound after 16 examples.
MIN_CONFIDENCE_LOWER_BOUND = 0.8

# Hold out the labels of 20% of the documents from training so that accuracy can be measured.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"

# Curated allowlist and blocklist entries for hosts and paths.
URL_LIST = (
    UrlListEntry(ALLOW, "org", "/"),
    UrlListEntry(BLOCK, "example.org", "/es/"),
    UrlListEntry(BLOCK, "example.org", "/en/1"),
    UrlListEntry(ALLOW, "com", "/fr/"),
    UrlListEntry(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to the folder of {name}"
        )
    return Path(directory, name)


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the BPE tokenizer with the production vocabulary."""
    return bpe.Tokenizer.from_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    docs = read_table(spark, input_dir, "documents")
    return fit_toxicity(docs, read_training_labels(spark, input_dir))


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return bpe.encode_and_decode(docs, load_tokenizer(tokenizer_dir)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page's URL, using ``URL_LIST`` matches as labels to mine rules for the rest."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    labelled = pages.withColumn(
        "blocked", match_list_entry(text_or_empty("url"), URL_LIST)["verdict"] == BLOCK
    )
    rules = mine_block_rules(labelled, min_assured=MIN_CONFIDENCE_LOWER_BOUND)
    return classify_urls(pages, URL_LIST, rules).drop("url")


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and report what each document had removed."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, min_run=1)
    return cleaned.select("doc_id", "removed_lines", "removed_spans", "text")


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join(read_table(spark, input_dir, "documents"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability, flagged at ``TOXICITY_THRESHOLD`` or above."""
    docs = read_table(spark, input_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, input_dir))
    return _to_predictions(scored, "toxicity", TOXICITY_THRESHOLD)


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash its regex matches."""
    docs = read_table(spark, input_dir, "documents")
    scanned = scan_secrets(docs, fit_secret_model(weak_label_findings(docs)))

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind, *_ in PATTERNS
    )
    matches_expr = format_spans(f"filter(secrets, s -> s.kind != '{LEARNED}')")
    return scanned.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({matches_expr}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_table(spark, input_dir, "documents"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed spans and their source documents."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "removed_chars", "removed_spans", "source_ids", "text"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = Benchmark.of(read_table(spark, input_dir, "benchmark"))
    return find_contamination(
        read_table(spark, input_dir, "documents"), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of high quality, flagged at ``QUALITY_THRESHOLD`` or above."""
    docs = read_table(spark, input_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, input_dir))
    )
    return _to_predictions(scored, "quality_score", QUALITY_THRESHOLD)


def benchmark_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    ranked = rank_documents(docs, items, query_id_column="item_id")
    return ranked.withColumnRenamed("query_id", "item_id")


def document_lengths(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, input_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(TOKEN_COUNT_MODEL, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations ending there."""
    end_digests = ordered_digest(
        trie.ends, ["node"], ["conv_id"], "string(conv_id)", "sha256"
    )
    return trie.nodes.join(end_digests, "node", "left").selectExpr(
        *trie.nodes.drop("node").columns,
        "coalesce(checksum, sha2('', 256)) AS ends_sha256",
    )


def _to_predictions(
    scored: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    scores = scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", f"{score_column} AS score"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))

"""Exact BM25 ranking over a full corpus, using inner-product search in ball trees.

Queries are processed in size-bounded blocks. For each block, one scan converts every document to a
sparse vector over the block's terms. Each task then builds ball trees over its partition, one
bounded shard at a time, and searches them for all queries in the block. Only term counts and each
task's top-k hits are shuffled, so frequent terms and large duplicate groups never become hot keys.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    row_number,
)

from lendlake.functions.sql import exprs
from lendlake.llm.arrays import Ragged
from lendlake.llm.ball_tree import BallTree, SparseVectors, TopKScores
from lendlake.llm.batches import apply_text_udf, to_struct_array
from lendlake.llm.corpus import MAX_POSITION, POSITION_EXPR, Corpus, text_or_empty
from lendlake.operators.ordered import with_totals_before
from lendlake.sources.folders import materialize, drop_scratch_tables

# Terms consist of ASCII letters, digits and non-ASCII bytes. All other bytes are separators.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()

# Number of intermediate groups that merge a query's per-task hits before the final top-k merge.
_MERGE_GROUPS = 256
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "score": pa.int64(), "position": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"{self} needs a k1 of at least 0 and a b from 0 to 100 percent"
            )

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, num_docs: int, total_terms: int) -> str:
        """Return SQL for the term frequency, in thousandths, that gives half the maximum impact."""
        length_norm = (
            f"({self.b_percent}BD * n_terms * {num_docs}) DIV {max(total_terms, 1)}"
        )
        return f"{self.k1_tenths} * (100 - {self.b_percent} + {length_norm})"

    @staticmethod
    def impacts(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return each term's score contribution per unit of weight, in millionths."""
        return 1_000_000_000 * frequencies // (1000 * frequencies + damping)


@dataclass(frozen=True)
class SearchLimits:
    """Size limits that bound memory use without affecting results.

    A block holds ``block_bytes`` of query text, plus at most one more query. A tree holds
    ``shard_entries`` distinct document-term pairs, plus at most one more document.
    """

    block_bytes: int = 1 << 20
    shard_entries: int = 250_000
    leaf_size: int = 32


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    top: int = 10,
    bm25: Bm25 = Bm25(),
    layout: SearchLimits = SearchLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "query_id",
    query_text_column: str = "text",
) -> DataFrame:
    """Return ``(query_id, rank, doc_id, score)`` for each query's ``top`` hits scoring above 0.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    Repeated query terms count once per occurrence. Ties are broken by ascending id, nulls last.
    Texts are never truncated. Queries and documents that are null or have no terms never match and
    are excluded from the statistics. Every row of ``docs`` is counted and ranked, including
    duplicates. Identical query rows are deduplicated; queries that share only an id, null or not,
    are ranked separately. Other columns are not read, and empty input gives empty output.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    texts = Corpus(docs, id_column, text_column).by_id()
    query_texts = queries.select(
        query_id_column, text_or_empty(query_text_column)
    ).toDF("query_id", "text")
    query_blocks = _assign_query_blocks(query_texts.distinct(), layout.block_bytes)
    block_ids = [
        row.block for row in query_blocks.select("block").distinct().collect()
    ] or [0]
    hits = reduce(
        DataFrame.union,
        (
            _search(texts, query_blocks.filter(f"block = {block}"), top, bm25, layout)
            for block in block_ids
        ),
    )
    return hits.join(query_blocks.select("query", "query_id"), "query").selectExpr(
        "query_id", "rank", f"nullif(position, {MAX_POSITION}) AS doc_id", "score"
    )


def _assign_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    """Add a unique ``query`` id and a ``block`` id to each row."""
    numbered = materialize(queries.withColumn("query", monotonically_increasing_id()))
    with_offsets = with_totals_before(
        numbered, [], ["query"], before=("sum", "octet_length(text) + 8")
    )
    query_blocks = materialize(
        with_offsets.selectExpr("* EXCEPT (before)", f"before DIV {block_bytes} block")
    )
    drop_scratch_tables(numbered)
    return query_blocks


def _search(
    texts: DataFrame, block: DataFrame, top: int, bm25: Bm25, layout: SearchLimits
) -> DataFrame:
    """Return the top hits ``(query, score, position, rank)`` for one block of queries."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    query_terms = {
        row.query: Counter(_normalize_text(row.text).split()) for row in block.collect()
    }
    vocabulary = {
        term: idx for idx, term in enumerate(sorted(set().union(*query_terms.values())))
    }

    term_counts = apply_text_udf(
        partial(_count_terms, broadcast(pa.array(list(vocabulary), pa.large_binary()))),
        "struct<n_terms: bigint, terms: array<int>, frequencies: array<bigint>>",
        col("text"),
    )
    vectors = materialize(texts.select(expr(POSITION_EXPR), inline(array(term_counts))))
    totals = exprs("count_if(n_terms > 0)", "coalesce(sum(n_terms), 0)")
    num_docs, total_terms = vectors.agg(*totals).first()
    doc_freqs = dict(vectors.select(explode("terms")).groupBy("col").count().collect())

    idf = np.array(
        [bm25.weight(doc_freqs.get(idx, 0), num_docs) for idx in vocabulary.values()]
    )
    query_vectors = {}
    for query, counts in query_terms.items():
        if term_ids := [vocabulary[term] for term in counts]:
            query_vectors[query] = np.array(term_ids), idf[term_ids] * list(
                counts.values()
            )
    candidates = vectors.filter("size(terms) > 0").selectExpr(
        "position",
        "terms",
        "frequencies",
        f"{bm25.damping(num_docs, total_terms)} AS damping",
    )
    hits = candidates.mapInArrow(
        partial(
            _search_partition, broadcast(query_vectors), len(vocabulary), top, layout
        ),
        "query bigint, score bigint, position bigint",
    )
    partial_hits = _select_top_hits(
        hits, top, "query", f"pmod(xxhash64(position), {_MERGE_GROUPS})"
    )
    ranked = materialize(_select_top_hits(partial_hits, top, "query"))
    drop_scratch_tables(vectors)
    return ranked


def _select_top_hits(hits: DataFrame, top: int, *by: str) -> DataFrame:
    rank_window = Window.partitionBy(*exprs(*by)).orderBy(desc("score"), "position")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {top}"
    )


def _normalize_text(text: str) -> bytes:
    """Encode text as UTF-8, lowercasing ASCII letters and replacing separators with spaces."""
    return text.encode().translate(_TERM_TRANSLATION_TABLE)


def _count_terms(vocabulary: Broadcast, texts: list[str]) -> pa.Array:
    """Return each text's total term count and the frequencies of its in-vocabulary terms."""
    token_lists = pc.split_pattern(
        pa.array(map(_normalize_text, texts), pa.large_binary()), b" "
    )
    tokens = token_lists.flatten()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    n_terms = np.bincount(
        rows[pc.binary_length(tokens).to_numpy() > 0], minlength=len(texts)
    )
    term_ids = pc.index_in(tokens, vocabulary.value).fill_null(-1).to_numpy()
    pairs, frequencies = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_struct_array(
        n_terms=n_terms,
        terms=Ragged(pairs.astype(np.int32), bounds).to_arrow(),
        frequencies=Ragged(frequencies, bounds).to_arrow(),
    )


def _search_partition(
    queries: Broadcast,
    width: int,
    top: int,
    layout: SearchLimits,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search one ball tree per shard, using the top-k scores so far to prune later trees."""
    top_hits = {query: TopKScores(top) for query in queries.value}
    for shard in _rebatch_into_shards(batches, layout.shard_entries):
        terms = Ragged.from_arrow(shard["terms"].cast(pa.list_(pa.int64())))
        damping = np.repeat(shard["damping"].to_numpy(), terms.lengths)
        impacts = Bm25.impacts(shard["frequencies"].flatten().to_numpy(), damping)
        positions = shard["position"].to_numpy()
        tree = BallTree(
            SparseVectors(terms, impacts), positions, width, layout.leaf_size
        )
        for query, (term_ids, weights) in queries.value.items():
            tree.search(term_ids, weights, top_hits[query])
    if hits := [
        (query, *hit) for query, query_hits in top_hits.items() for hit in query_hits
    ]:
        yield pa.record_batch(list(zip(*hits, strict=True)), schema=_HITS_SCHEMA)


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_entries: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into shards, emitting each once it reaches ``shard_entries`` term entries."""
    buffer, remaining = [], shard_entries
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(
                batch["terms"].value_lengths().to_numpy(), dtype=np.int64
            )
            num_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_sizes[num_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], shard_entries
    if buffer:
        yield pa.concat_batches(buffer)

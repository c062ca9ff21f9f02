"""Exact deduplication using an extendible hash index stored in the shared folder.

The leading bits of a text's hash select a directory slot, which maps to a bucket (a hash range).
While any bucket exceeds its capacity in bytes of distinct text, the directory doubles and those
buckets split. Each bucket is assigned to one task, which compares texts with equal hashes byte for
byte and resolves collisions by chaining. Splitting cannot distribute duplicates of one text, so a
bucket skewed by duplicates gets overflow pages, which other tasks pre-aggregate to one entry per
text before a final merge. A text with a unique hash needs no comparison, so only its hash is
shuffled.

Uses only DataFrame operations; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    regexp_replace,
    shiftright,
    shiftrightunsigned,
)

from lendlake.functions.sql import exprs
from lendlake.llm.corpus import POSITION_EXPR, Corpus, broadcast_if_small
from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize

BUCKET_BYTES = 16 << 20
# Caps the broadcast directory at 262,144 slots. A corpus that needs more gets larger buckets.
MAX_DEPTH = 18
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class HashDirectory:
    """``(slot, bucket, local_depth, pages)`` for the 2 ** depth slots, plus the task count.

    A bucket is identified by its first slot and has one page unless it overflows.
    """

    slots: DataFrame
    depth: int
    owners: int


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    hash_bits: int = 64,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    The smallest id in each group is kept; a null id is kept only if no duplicate has an id. Null
    texts are treated as empty. Duplicate rows all count toward ``group_size`` and get the same
    result. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    ``bucket_bytes`` and ``hash_bits`` tune the index and do not affect the result.
    """
    return _flag_duplicates(
        Corpus(docs, id_column, text_column), bucket_bytes, hash_bits
    ).drop("key")


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, unchanged, one per duplicate group."""
    corpus = Corpus(docs, id_column, text_column)
    return corpus.once_each(_flag_duplicates(corpus, bucket_bytes, hash_bits=64))


def _hashed(texts: DataFrame, hash_bits: int) -> DataFrame:
    normalized_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return texts.withColumn("text", normalized_text).selectExpr(
        "*",
        f"shiftleft(xxhash64(text), {64 - hash_bits}) AS hash",
        "sha2(text, 256) AS text_sha256",
        f"octet_length(text) + {_ENTRY_BYTES}L AS bytes",
    )


def _flag_duplicates(corpus: Corpus, bucket_bytes: int, hash_bits: int) -> DataFrame:
    rows = materialize(_hashed(corpus.texts(), hash_bits).drop("text"))
    shared_hashes = materialize(
        rows.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates, unique_rows = (
        lookup_join(rows, shared_hashes, ["hash"], how)
        for how in ("left_semi", "left_anti")
    )
    unique_rows = unique_rows.withColumn("bytes", lit(_ENTRY_BYTES))
    directory = build_hash_directory(candidates.unionByName(unique_rows), bucket_bytes)
    texts = _hashed(corpus.all_texts_of(candidates), hash_bits)
    entries = _entries(
        texts.unionByName(unique_rows, allowMissingColumns=True), directory
    )

    # Texts with equal hashes have already been compared byte for byte. A row's text only needs to
    # be reread after a hash collision, to find its entry in the collision chain.
    matched = lookup_join(
        rows, entries.filter("chain_length = 1").drop("text"), ["hash"], "inner"
    )
    collisions = entries.filter("chain_length > 1")
    if not collisions.isEmpty():
        resolved = texts.join(broadcast_if_small(collisions), ["hash", "text"])
        matched = matched.unionByName(resolved.drop("text"))
    return matched.selectExpr(
        "key",
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "key = first.key AS kept",
        "text_sha256",
    )


def build_hash_directory(rows: DataFrame, bucket_bytes: int) -> HashDirectory:
    """Build the directory for ``(hash, bytes)`` rows, doubling it until no bucket is overfull."""
    hashes = rows.groupBy("hash").agg(
        *exprs("max(bytes) AS bytes", "sum(bytes) AS with_copies")
    )
    # Cap each text's load so that one long text cannot force splits until it has its own bucket.
    load_expr = f"sum(least(bytes, {max(bucket_bytes // 4, 1)})) AS load"
    by_finest_slot = hashes.groupBy(_directory_slot(MAX_DEPTH).alias("finest"))
    loads = materialize(
        by_finest_slot.agg(*exprs(load_expr, "sum(with_copies) AS with_copies"))
    )
    totals = loads.agg(F.sum("load"), F.sum("with_copies")).first()
    total_load, total_bytes = (total or 0 for total in totals)
    capacity = max(bucket_bytes, total_bytes >> (MAX_DEPTH - 1))

    def assign_slots(depth: int) -> DataFrame:
        return loads.withColumn("slot", shiftright("finest", MAX_DEPTH - depth))

    # At any smaller depth the average bucket exceeds its capacity.
    depth = max((total_load // capacity).bit_length() - 1, 0)
    slots = rows.sparkSession.range(0, 1 << depth, 1, 1)
    slots = slots.selectExpr("id AS slot", f"{depth} AS local_depth")
    while depth < MAX_DEPTH and total_load > capacity:
        size_aggs = exprs("sum(load) AS load", "count(*) AS parts")
        slot_loads = assign_slots(depth).groupBy("slot").agg(*size_aggs)
        overfull = materialize(slot_loads.filter(f"load > {capacity} AND parts > 1"))
        if overfull.isEmpty():
            break
        depth += 1
        slots = slots.join(broadcast(overfull), "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            f"IF(load IS NULL, local_depth, {depth}) AS local_depth",
        )

    spare_bits = f"{depth} - local_depth"
    slots = slots.selectExpr(
        "*", f"shiftleft(shiftright(slot, {spare_bits}), {spare_bits}) bucket"
    )
    pages = assign_slots(depth).join(broadcast(slots), "slot").groupBy("bucket")
    pages = pages.agg(expr(f"sum(with_copies) DIV {capacity} AS pages"))
    slots = slots.join(broadcast(pages), "bucket", "left")
    slots = slots.selectExpr(
        "slot", "bucket", "local_depth", "greatest(pages, 1) AS pages"
    )
    return HashDirectory(
        materialize(slots), depth, max(1 << depth, total_bytes // capacity)
    )


def _directory_slot(depth: int) -> Column:
    return shiftright(shiftrightunsigned("hash", 64 - MAX_DEPTH), MAX_DEPTH - depth)


def _entries(texts: DataFrame, directory: HashDirectory) -> DataFrame:
    """Return ``(hash, text, first, group_size, chain_length)`` for each distinct text.

    ``text`` is retained only for entries that may need another comparison.
    """
    # Duplicate rows share a key, so salt with the input partition id to spread them across pages.
    page_expr = "pmod(xxhash64(key, spark_partition_id()), pages)"
    routed = texts.withColumn("slot", _directory_slot(directory.depth))
    routed = routed.join(broadcast(directory.slots), "slot").selectExpr(
        f"int(pmod(bucket + {page_expr}, {directory.owners})) AS owner",
        "pages > 1 AS overflows",
        "hash",
        "text",
        f"struct({POSITION_EXPR}, key, doc_id) AS document",
    )
    partitioned = routed.repartitionById(directory.owners, "owner")
    distinct_texts = partitioned.groupBy("owner", "hash", "overflows", "text").agg(
        *exprs("min(document) AS first", "count(*) AS group_size")
    )
    chains = _with_chain_length(distinct_texts, "owner", "hash").drop("owner")
    retained_text = expr("IF(overflows OR chain_length > 1, text, NULL)")
    pages = materialize(chains.withColumn("text", retained_text))

    merged = pages.filter("overflows").groupBy("hash", "text")
    merged = merged.agg(*exprs("min(first) AS first", "sum(group_size) AS group_size"))
    single_page_entries = pages.filter("NOT overflows").drop("overflows")
    return single_page_entries.unionByName(_with_chain_length(merged, "hash"))


def _with_chain_length(entries: DataFrame, *by: str) -> DataFrame:
    return entries.withColumn("chain_length", count("*").over(Window.partitionBy(*by)))

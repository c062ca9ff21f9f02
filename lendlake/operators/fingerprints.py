"""Per-group checksums for comparing copies of a table without a row-by-row comparison."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby, starmap
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendlake.functions.documents import to_json_text
from lendlake.functions.sql import exprs, literal, struct_of, with_computed

_HEX_DIGITS_PER_LIMB = 15
_LIMBS = 4
_GROUPS_PER_BATCH = 10_000


def unordered_checksums(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and an order-independent SHA-256 ``checksum`` per group.

    Per-row SHA-256 hashes are summed, so duplicates affect the checksum. Each task emits one
    partial sum per group, so no input rows are shuffled.
    """
    hashed = with_computed(df, _hash=f"sha2({to_json_text(struct_of(columns))}, 256)")
    offsets = range(1, _LIMBS * _HEX_DIGITS_PER_LIMB, _HEX_DIGITS_PER_LIMB)
    limbs = (
        f"bigint(conv(substr(_hash, {offset}, {_HEX_DIGITS_PER_LIMB}), 16, 10))"
        for offset in offsets
    )
    limb_sums = ", ".join(f"sum(CAST({limb} AS decimal(28,0)))" for limb in limbs)
    return hashed.groupBy(*group_by).agg(
        *exprs(
            "count(*) AS row_count",
            f"sha2(concat_ws(':', count(*), {limb_sums}), 256) AS checksum",
        )
    )


def ordered_digest(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    text_expr: str,
    algorithm: str = "md5",
) -> DataFrame:
    """Compute ``row_count`` and a ``checksum`` of each group's ordered, comma-separated texts.

    Any SQL database can reproduce this with an ordered string aggregate. Sorting the rows and
    concatenating them into chunks is distributed. The hash itself cannot be parallelized, so one
    task per group then streams the chunks through it in constant memory.
    """
    entries = df.selectExpr(
        f"to_json({struct_of(group_by)}) AS _group",
        f"{struct_of(order_by)} AS _order",
        f"{text_expr} AS _text",
    )
    chunks = (
        # Break ties by input partition id so that duplicate rows are also spread across partitions.
        entries.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange("_group", "_order", "_origin")
        .sortWithinPartitions("_group", "_order")
        .selectExpr("_group", "_text", "monotonically_increasing_id() AS _position")
        .mapInArrow(
            _concat_chunks,
            "_group string, _position bigint, _rows bigint, _chunk binary",
        )
    )
    digests = (
        chunks.repartition("_group")
        .sortWithinPartitions("_group", "_position")
        .mapInArrow(
            partial(_hash_chunks, algorithm),
            "_group string, row_count bigint, checksum string",
        )
    )
    group_schema = literal(df.select(*group_by).schema.simpleString())
    return digests.selectExpr(
        f"inline(array(from_json(_group, {group_schema})))", "row_count", "checksum"
    )


def _concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pc.run_end_encode(batch["_group"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        texts = pa.ListArray.from_arrays(offsets, batch["_text"].cast(pa.binary()))
        yield pa.record_batch(
            {
                "_group": runs.values,
                "_position": batch["_position"].take(offsets[:-1]),
                "_rows": texts.value_lengths().cast(pa.int64()),
                "_chunk": pc.binary_join(texts, b","),
            }
        )


def _hash_chunks(
    algorithm: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_group(group: str, chunks: Iterator[dict]) -> dict:
        digest = hashlib.new(algorithm, usedforsecurity=False)
        row_count = 0
        for chunk in chunks:
            digest.update(b"," if row_count else b"")
            digest.update(chunk["_chunk"])
            row_count += chunk["_rows"]
        return {"_group": group, "row_count": row_count, "checksum": digest.hexdigest()}

    sorted_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    results = starmap(hash_group, groupby(sorted_chunks, itemgetter("_group")))
    return map(pa.RecordBatch.from_pylist, batched(results, _GROUPS_PER_BATCH))

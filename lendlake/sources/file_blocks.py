"""Read files too large for a single column value as byte blocks, in parallel.

Blocks are split after a separator, such as a line feed. Concatenating them reproduces the file.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.functions.sql import exprs, literal
from lendlake.sources.folders import materialize
from lendlake.sources.landed_files import normalize_file_uri

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_blocks(objects_df: DataFrame, separator: str) -> DataFrame:
    """Read each object's file as ``(object_id, block, content)`` rows.

    ``objects_df`` is collected, so it must be small. Spark's text reader strips separators and the
    byte order mark (BOM); the ``length`` column is used to determine which bytes to restore.
    """
    if (sep_size := len(separator.encode())) == len(_BYTE_ORDER_MARK):
        raise ValueError(
            "a separator of three bytes could not be told from a byte order mark"
        )
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.object_key)
        for row in objects_df.collect()
    ]
    lines_df = objects_df.sparkSession.read.text(
        paths, lineSep=separator, recursiveFileLookup=True
    )
    indexed_df = lines_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS run",
        "binary(value) AS content",
    )
    concatenated_df = indexed_df.mapInArrow(
        partial(_concat_parts, separator.encode()), indexed_df.drop("run").schema
    )
    blocks_df = materialize(concatenated_df).selectExpr(
        f"{normalize_file_uri('path')} AS object_key",
        "struct(split, place) AS block",
        "content",
    )
    file_stats_df = blocks_df.groupBy("object_key").agg(
        *exprs(
            "min(block) AS first", "max(block) AS last", "sum(length(content)) AS total"
        )
    )
    needs_bom = f"block = first AND length - total + {sep_size} IN (3, {sep_size + 3})"
    has_extra_sep = f"block = last AND length - total + {sep_size} IN (0, 3)"
    files_df = broadcast(materialize(file_stats_df.join(objects_df, "object_key")))
    return blocks_df.join(files_df, "object_key").selectExpr(
        "object_id",
        "block",
        f"""concat(IF({needs_bom}, {literal(_BYTE_ORDER_MARK)}, X''),
                   substr(content, 1, length(content) - IF({has_extra_sep}, {sep_size}, 0))) AS content""",
    )


def _concat_parts(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = pa.array(
            [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()], pa.int32()
        )
        parts = pa.ListArray.from_arrays(offsets, batch["content"].cast(pa.binary()))
        content = pc.binary_join_element_wise(
            pc.binary_join(parts, separator), b"", separator
        )
        block_starts = batch.select(["path", "split", "place"]).take(offsets[:-1])
        yield block_starts.append_column("content", content)


def stream_files(
    blocks_df: DataFrame,
    process_file: Callable[[Iterator[bytes]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``process_file`` to each file's ordered blocks and return its rows with ``object_id``.

    Use this for non-splittable work. Each file is read by a single task, a few blocks at a time.
    """
    schema = StructType.fromDDL(f"object_id bigint, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_blocks = (block for batch in batches for block in batch.to_pylist())
        for object_id, file_blocks in groupby(sorted_blocks, itemgetter("object_id")):
            for row in process_file(map(itemgetter("content"), file_blocks)):
                yield pa.RecordBatch.from_pylist(
                    [row | {"object_id": object_id}], arrow_schema
                )

    partitioned_df = blocks_df.repartition("object_id").sortWithinPartitions(
        "object_id", "block"
    )
    return partitioned_df.mapInArrow(process_partition, schema)


def compute_file_hashes(blocks_df: DataFrame) -> DataFrame:
    """Return ``(object_id, byte_count, sha256_hex)`` for each file."""

    def hash_file(chunks: Iterator[bytes]) -> list[dict]:
        digest, byte_count = hashlib.sha256(), 0
        for chunk in chunks:
            digest.update(chunk)
            byte_count += len(chunk)
        return [{"byte_count": byte_count, "sha256_hex": digest.hexdigest()}]

    return stream_files(blocks_df, hash_file, "byte_count bigint, sha256_hex string")

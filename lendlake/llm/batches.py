"""Run Python UDFs over texts in bounded-size chunks, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct, when

# Vectorized code uses tens of bytes per character and is fastest when they fit in the CPU cache.
PIECE_BYTES = 256 << 10

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_CONFIG = {_BATCH_BYTES_SETTING: str(8 * PIECE_BYTES)}


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks each, unless the session already sets a limit.

    By default, the JVM and each Python worker hold off-heap buffers of up to 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SMALL_BATCH_CONFIG[_BATCH_BYTES_SETTING])


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``func(texts, *extra_columns)`` as an Arrow UDF that returns one value per text.

    ``func`` receives a list of complete, non-null texts and an Arrow array for each extra column.
    """

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0)):
                texts, *extra_arrays = batch[chunk].flatten()
                yield func(decode_strings(texts), *extra_arrays)

    fields = (
        column.alias(f"field_{i}") for i, column in enumerate((text, *extra_columns))
    )
    return apply_in_chunks(struct(*fields))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices, each covering at most ``PIECE_BYTES`` plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // PIECE_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted ascending by ``column`` so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[column].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        if last_group_start or pending and pending[0][column][0] != batch[column][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``(start, end)`` code point spans, if any, from a text column."""

    def remove_from_chunk(texts: list[str], spans: pa.Array) -> pa.Array:
        return pa.array(map(_remove_text_spans, texts, spans.to_pylist()), pa.string())

    has_spans = spans.isNotNull()
    clean_text = apply_text_udf(
        remove_from_chunk, "string", when(has_spans, text), spans
    )
    return when(has_spans, clean_text).otherwise(text)


def _remove_text_spans(text: str, spans: list[dict] | None) -> str:
    offsets = [
        0,
        *(span[field] for span in spans or () for field in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )

"""Count tokens with a public tokenizer without holding all of a long text's token IDs in memory.

Long texts are split into segments at boundaries that no token can span. Segments are encoded in
batches of roughly equal byte size, and only the token counts leave Python. No shuffle is needed.

Tokenizers treat the start of a text specially, for example by prepending a space. To compensate,
each segment overlaps the previous one by a character, and that character's own token count is
subtracted.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lendlake.llm.batches import iter_chunk_slices, decode_strings
from lendlake.llm.corpus import text_or_empty

# Number of characters to check on each side of a candidate split point.
_CONTEXT_CHARS = 8


class Encoder(Protocol):
    """Tokenizer interface required for counting tokens."""

    def lengths(self, texts: list[str]) -> list[int]:
        """Return each text's token count, without added special tokens, truncation or padding."""

    def next_cut(self, text: str, start: int) -> int | None:
        """Return the first position at or after ``start`` that no token can span in any context."""


class SentencePieceEncoder:
    """Encoder for a SentencePiece ``.model``. Splits only character pairs that no piece contains."""

    _SPACE = "▁"

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.vocab_size())
        self._has_bytes = any(map(self._model.is_byte, ids))
        self._pieces = set(self._model.id_to_piece(list(ids)))
        self._joined = {a + b for piece in self._pieces for a, b in pairwise(piece)}

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))

    def next_cut(self, text: str, start: int) -> int | None:
        return next(
            (pos for pos in range(start, len(text)) if self._can_cut(text, pos)), None
        )

    def _can_cut(self, text: str, pos: int) -> bool:
        pair = text[pos - 1 : pos + 1].replace(" ", self._SPACE)
        if pair in self._joined or pair[0] == self._SPACE:
            return False
        # Without byte fallback, consecutive unknown characters are encoded as a single token.
        if not (self._has_bytes or pair[0] in self._pieces):
            return False
        context = text[max(pos - _CONTEXT_CHARS, 0) : pos + _CONTEXT_CHARS]
        return self._model.normalize(context).endswith(
            context.replace(" ", self._SPACE)
        )


class WordEncoder:
    """Encoder for a Hugging Face tokenizers ``.json``. Splits at pre-tokenizer word boundaries."""

    _GAP = re.compile(r"(?<=[^\W\d_])[ \n](?=[^\W\d_])")

    def __init__(self, model: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(model)
        self._model.no_truncation()
        self._model.no_padding()
        self._added = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        self._reach = _CONTEXT_CHARS + max(map(len, self._added), default=0)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode_batch_fast(texts, add_special_tokens=False))
        )

    def next_cut(self, text: str, start: int) -> int | None:
        if self._model.pre_tokenizer is None:
            return None
        candidates = (match.start() for match in self._GAP.finditer(text, start))
        return next((pos for pos in candidates if self._can_cut(text, pos)), None)

    def _can_cut(self, text: str, pos: int) -> bool:
        context = text[max(pos - self._reach, 0) : pos + self._reach]
        if any(token in context for token in self._added):
            return False
        return self._words(text[pos - 1]) == self._words(text[pos - 1 : pos + 2])[:1]

    def _words(self, text: str) -> list[str]:
        if normalizer := self._model.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._model.pre_tokenizer.pre_tokenize_str(text)]


_ENCODERS = {".model": SentencePieceEncoder, ".json": WordEncoder}


@dataclass(frozen=True)
class BatchLimits:
    """Segment and batch sizes that limit memory use. They do not affect token counts.

    A segment ends at the first safe split point after ``segment_chars``. A batch is flushed once
    it reaches ``batch_bytes``.
    """

    segment_chars: int = 2048
    batch_bytes: int = 64 << 10

    def __post_init__(self):
        if self.segment_chars < 1:
            raise ValueError(f"{self} needs segments of at least one character")

    def segments(self, encoder: Encoder, text: str) -> Iterator[tuple[str, int]]:
        """Yield ``(segment, sign)`` pairs whose signed token counts sum to the text's count."""
        start = 0
        while split_pos := encoder.next_cut(text, start + 1 + self.segment_chars):
            yield text[start:split_pos], 1
            start = split_pos - 1
            yield text[start], -1
        yield text[start:], 1

    def batches(
        self, encoder: Encoder, texts: list[str]
    ) -> Iterator[list[tuple[int, str, int]]]:
        """Yield ``(row, segment, sign)`` tuples in batches of roughly equal byte size."""
        batch, num_bytes = [], 0
        for row, text in enumerate(texts):
            for segment, sign in self.segments(encoder, text):
                batch.append((row, segment, sign))
                num_bytes += len(segment.encode())
                if num_bytes >= self.batch_bytes:
                    yield batch
                    batch, num_bytes = [], 0
        if batch:
            yield batch

    def counts(self, encoder: Encoder, texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        for batch in self.batches(encoder, texts):
            rows, segments, signs = map(list, zip(*batch, strict=True))
            np.add.at(totals, rows, np.multiply(encoder.lengths(segments), signs))
        return totals


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    text_column: str = "text",
    batching: BatchLimits = BatchLimits(),
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a tokenizers ``.json`` file, read only on
    the driver. No special tokens are added, and any that appear in a text follow the library's
    default handling. Null and empty texts have zero tokens. Texts are never truncated, and a span
    with no safe split point is encoded as one segment. Rows are counted independently, including
    duplicates. Other columns are unchanged, and empty input produces empty output.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{path.name} is not a {' or '.join(_ENCODERS)} file")
    encoder_cls = _ENCODERS[path.suffix]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(broadcast_model.value)
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield pa.array(batching.counts(encoder, decode_strings(texts[chunk])))

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty(text_column)))

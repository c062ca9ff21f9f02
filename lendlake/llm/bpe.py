"""Linear-time, byte-level byte-pair encoding (BPE) and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that BPE on the pair's bytes yields that same pair. The encoder therefore never runs merges over a
text. It takes the longest match from the vocabulary automaton and backtracks to shorter tokens or
earlier choices until all adjacent pairs are compatible. Bytes are stored as Latin-1 characters
because pyahocorasick operates on strings.
"""

import base64
import re
import sys
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lendlake.llm.arrays import Ragged
from lendlake.llm.batches import apply_text_udf, to_struct_array
from lendlake.llm.corpus import array_or_empty, text_or_empty

# Pre-tokenizes into contractions, words, numbers, symbols and whitespace. Tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, then numbers, added after Unicode 16. The ``regex`` package recognizes them, but the
# reference tokenizers for the public vocabularies split them like any other symbol.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F

    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_NEWER_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
)
# A single range check rejects most characters before the full character class is tested.
_NEWER_CHAR_PATTERN = re.compile(f"[\u0558-\U0010ffff](?<=[{_NEWER_CHARS}])")

# Limits for each task's token id cache: number of pieces (about 60 MB) and bytes per piece.
MAX_REMEMBERED_PIECES = 500_000
MAX_CACHED_LENGTH = 48
_DECODE_BATCH_SIZE = 256


class _MemoCache(dict):
    """A dict that memoizes a single-argument function."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        value = self[key] = self._function(key)
        return value


class _PieceEncoder(dict):
    """A lazily populated cache from pre-tokenized pieces to their packed token ids."""

    def __init__(self, ranks: dict[str, int]):
        self._ranks = ranks
        self._reach = max(map(len, ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            self._automaton.add_word(token)
        self._packed = _MemoCache(lambda token: np.int32(ranks[token]).tobytes())
        self._prefix_tokens = _MemoCache(self._tokens_that_start)
        self._history = _MemoCache(self._merges)
        self._compatible = _MemoCache(
            lambda before: _MemoCache(partial(self._stay_apart, before))
        )
        self._encoded = 0

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._search(data)
        packed = b"".join(map(self._packed.__getitem__, tokens))
        self._encoded += 1 + len(data) // MAX_CACHED_LENGTH
        if self._encoded > MAX_REMEMBERED_PIECES:
            self.clear()
            self._compatible.clear()
            self._encoded = 0
        if len(data) <= MAX_CACHED_LENGTH:
            self[piece] = packed
        return packed

    def _search(self, data: str) -> list[str]:
        """Split ``data`` into compatible tokens using longest-match search with backtracking.

        Only one compatible sequence ends at any byte offset, so a dead-end offset is never
        revisited. This keeps the search linear.
        """
        longest_prefix = self._automaton.longest_prefix
        prefix_tokens = self._prefix_tokens
        compatible = self._compatible
        max_token_length = self._reach
        tokens, dead_ends, offset = [""], set(), 0
        while lookahead := data[offset : offset + max_token_length]:
            may_follow = compatible[tokens[-1]]
            for token in prefix_tokens[lookahead[: longest_prefix(lookahead)]]:
                if may_follow[token] and (end := offset + len(token)) not in dead_ends:
                    tokens.append(token)
                    offset = end
                    break
            else:
                dead_ends.add(offset)
                offset -= len(tokens.pop())
        return tokens[1:]

    def _tokens_that_start(self, matched: str) -> list[str]:
        prefixes = (matched[:length] for length in range(len(matched), 0, -1))
        return [sys.intern(prefix) for prefix in prefixes if prefix in self._ranks]

    def _merges(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history: ``(rank, first part, last part)`` before each merge.

        The last entry is the final state and has an infinite rank.
        """
        parts, history = list(token), []
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            history.append((min_rank := min(ranks, default=inf), parts[0], parts[-1]))
            if min_rank == inf:
                return history
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, before: str, after: str) -> bool:
        """Check whether BPE preserves two adjacent tokens. ``before`` is empty at a piece start."""
        right_history = self._history[after]
        if not before or right_history[-1][1] != after:
            return right_history[-1][1] == after
        # Replay both histories in rank order and check if a cross-boundary merge takes priority.
        left_history, i, j = self._history[before], 0, 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < inf:
                i += 1
            else:
                return True


class Tokenizer:
    """A BPE tokenizer defined by a ranked vocabulary and a pre-tokenization pattern.

    The vocabulary must contain all 256 bytes. Letter and number classes follow Unicode 16.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a rank file with one space-separated Base64 token and rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        """Pickle only the vocabulary and pattern. Each task rebuilds the automaton and caches."""
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def _pieces(self) -> _PieceEncoder:
        return _PieceEncoder(
            {token.decode("latin-1"): rank for token, rank in self.ranks.items()}
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into pieces that are encoded independently."""
        if text.isascii() or not _NEWER_CHAR_PATTERN.search(text):
            return self.pattern.findall(text, concurrent=False)
        masked_text = _NEWER_CHAR_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[slice(*match.span())] for match in self.pattern.finditer(masked_text)
        ]

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special token strings are treated as ordinary text."""
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self.split(text))), np.int32
        )

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        ids = [self.encode(text) for text in texts]
        return Ragged.of_lengths(np.concatenate(ids), list(map(len, ids))).to_arrow()

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._bytes_by_id)))
        tokens = Ragged.of_lengths(
            self._bytes_by_id.take(masked_ids), id_lists.value_lengths().to_numpy()
        )
        return pc.binary_join(tokens.to_arrow(), b"")


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids array<int>``, the encoding of each whole text, without a shuffle.

    Null and empty texts have no tokens. Every row is encoded by itself, repeated ones too, and an
    existing ``token_ids`` is replaced. Between equal ranks the leftmost pair merges first. Time is
    linear however long a text or word is, and no rows give no rows.
    """
    ids = apply_text_udf(tokenizer.encode_all, "array<int>", text_or_empty(text_column))
    return docs_df.withColumn("token_ids", ids)


def decode(
    docs_df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded binary`` column with the decoded bytes of each list of token ids.

    The output is binary because a partial encoding may end mid-character. A null or empty list
    decodes to empty bytes, and a list with a null or unknown id decodes to null. An existing
    ``decoded`` column is replaced.
    """

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield tokenizer.decode_all(batch[start : start + _DECODE_BATCH_SIZE])

    return docs_df.withColumn(
        "decoded", decode_batches(array_or_empty(col(ids_column)))
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` so each task uses one Python worker instead of two."""

    def round_trip(texts: list[str]) -> pa.Array:
        ids = tokenizer.encode_all(texts)
        return to_struct_array(token_ids=ids, decoded=tokenizer.decode_all(ids))

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    result = apply_text_udf(round_trip, return_type, text_or_empty(text_column))
    return docs_df.withColumns(
        {name: result[name] for name in ("token_ids", "decoded")}
    )

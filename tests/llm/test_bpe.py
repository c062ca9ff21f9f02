import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import bpe, queries
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, plan_of, rows_of

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SURROGATES = range(0xD800, 0xE000)


def build_reference_encoder(tokenizer):
    pattern = tokenizer.pattern.pattern
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def both(request):
    tokenizer = bpe.Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], request.param)
    )
    return lambda text: tokenizer.encode(text).tolist(), build_reference_encoder(
        tokenizer
    )


@settings(max_examples=400, deadline=None)
@given(text=st.text() | st.text(" \n\t'stdlrve1.=é日\u00a0\x1c"))
def test_encoding_matches_tiktoken_for_arbitrary_text(both, text):
    encode, reference_encode = both
    assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("plane", range(17))
def test_encoding_matches_tiktoken_for_every_unicode_character(tokenizer, plane):
    code_points = range(plane << 16, plane + 1 << 16)
    chars = (
        chr(code_point) for code_point in code_points if code_point not in SURROGATES
    )
    text = "".join(f"{char}'s  {char}" for char in chars)
    assert tokenizer.encode(text).tolist() == build_reference_encoder(tokenizer)(text)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "0", "ÃÂ", "<|endoftext|>"])
def test_encoding_matches_tiktoken_for_long_repeated_sequences(both, unit):
    encode, reference_encode = both
    assert encode(unit * 5001) == reference_encode(unit * 5001)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = {"".join(rng.choices("abc", k=rng.randint(2, 5))): 0 for _ in range(60)}
    tokenizer = bpe.Tokenizer(
        BYTE_RANKS | {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    )
    text = " ".join(
        "".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(300)
    )
    assert tokenizer.encode(text).tolist() == build_reference_encoder(tokenizer)(text)


def test_piece_cache_size_is_bounded(monkeypatch, sample_texts):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_PIECES", 50)
    tokenizer = queries.load_tokenizer()
    text = "".join(text for _, text in sample_texts[:20])
    assert tokenizer.encode(text).tolist() == build_reference_encoder(tokenizer)(text)
    assert len(tokenizer._pieces) <= 51


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(odd_docs, docs, tokenizer):
    decoded_df = bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer)
    assert decoded_df.columns == odd_docs.columns
    expected = sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(decoded_df, "doc_id", "decoded") == expected
    assert rows_of(bpe.encode_and_decode(odd_docs, tokenizer)) == rows_of(decoded_df)
    assert bpe.decode(bpe.encode(docs([]), tokenizer), tokenizer).collect() == []


def test_decoding_unknown_ids_returns_null(spark, tokenizer):
    rows = [(1, None), (2, []), (3, [64, 65]), (4, [64, 50256]), (5, [-1]), (6, [None])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "id int, token_ids array<int>"), tokenizer
    )
    assert [row[2] for row in rows_of(decoded_df)] == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_report_digests_match_tiktoken(spark, sample_dir, sample_texts, tokenizer):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_reference_encoder(tokenizer)
    report = queries.bpe_round_trip(spark, sample_dir)
    assert rows_of(report) == [
        (
            doc_id,
            len(ids := encode(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in sample_texts
    ]
    assert "Exchange" not in plan_of(report)
    assert plan_of(report).count("piecewise(") == 1

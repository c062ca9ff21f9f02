from functools import cache

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlake.llm import queries
from lendlake.llm.token_counts import (
    BatchLimits,
    SentencePieceEncoder,
    WordEncoder,
    count_tokens,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, sort_rows, plan_of, rows_of

TOKENIZER_FILES = [queries.TOKEN_COUNT_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_CHARS = [*"a Z é 7 . ; ' 日 本 🙂 ▁ Σ İ ́ ᄀ ᅡ \0".split(), *" \n\r\t\xa0"]
EDGE_CASE_CHARS += [
    "  ",
    "the",
    " the",
    "'s",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def whole_text_counter(name):
    path = str(queries.resolve_tokenizer_path(name))
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def encoder_of(name):
    encoder_cls = SentencePieceEncoder if name.endswith(".model") else WordEncoder
    return encoder_cls(queries.resolve_tokenizer_path(name).read_bytes())


def test_report_matches_tokenizer_library(spark, sample_dir, sample_texts):
    count = whole_text_counter(queries.TOKEN_COUNT_MODEL)
    expected = [
        (i, len(text.encode()), n := count(text), n > 4096) for i, text in sample_texts
    ]
    assert any(row[-1] for row in expected)
    report_df = queries.document_lengths(spark, sample_dir)
    assert rows_of(report_df) == expected
    assert "Exchange" not in plan_of(report_df)
    assert plan_of(report_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=2), max_size=40).map(
        "".join
    )
)
def test_splitting_at_safe_boundaries_preserves_token_counts(name, text):
    counts = BatchLimits(segment_chars=1, batch_bytes=16).counts(
        encoder_of(name), [text, text]
    )
    assert counts.tolist() == [whole_text_counter(name)(text)] * 2


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batches_are_balanced_despite_skewed_text_lengths(name):
    texts = ["a", LONG_TEXT, *["short one"] * 3000, LONG_TEXT]
    *full_batches, _ = BatchLimits(200, 10_000).batches(encoder_of(name), texts)
    sizes = [
        sum(len(segment.encode()) for _, segment, _ in batch) for batch in full_batches
    ]
    assert 10_000 <= min(sizes) <= max(sizes) < 10_500


def test_sentencepiece_splits_unspaced_text_but_not_mergeable_runs():
    encoder = encoder_of(queries.TOKEN_COUNT_MODEL)
    limits = BatchLimits(segment_chars=100)
    assert (
        max(len(segment) for segment, _ in limits.segments(encoder, "日本語" * 5000))
        < 110
    )
    assert list(limits.segments(encoder, "a" * 5000)) == [("a" * 5000, 1)]


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_handles_edge_case_rows(odd_docs, docs, name):
    path = queries.resolve_tokenizer_path(name)
    count = whole_text_counter(name)
    conflicting_df = odd_docs.withColumnRenamed("count", "n_tokens")
    counts_df = count_tokens(conflicting_df, path)
    assert counts_df.columns == conflicting_df.columns
    assert rows_of(counts_df, "doc_id", "n_tokens") == sort_rows(
        (i, count(t)) for i, t in EDGE_CASE_ROWS
    )
    assert count_tokens(docs([]), path).collect() == []


def test_text_at_context_limit_is_not_flagged_as_too_long(spark, docs, tmp_path):
    rows = [(num_tokens, " ".join(["the"] * num_tokens)) for num_tokens in (4096, 4097)]
    docs([*rows, (1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(queries.document_lengths(spark, tmp_path)) == [
        (1, 0, 0, False),
        (4096, 16383, 4096, False),
        (4097, 16387, 4097, True),
    ]


def test_ignores_truncation_and_padding_in_tokenizer_file():
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(TOKENIZER_FILES[1]))
    )
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    assert WordEncoder(tokenizer.to_str().encode()).lengths(["a b c d", ""]) == [4, 0]


def test_rejects_unsupported_tokenizer_file_types(docs):
    with pytest.raises(ValueError, match="not a .model or .json file"):
        count_tokens(docs([]), "ranks.txt")

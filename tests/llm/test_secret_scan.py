"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string
import uuid

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm import queries
from lendlake.llm.char_cnn import CharCnn, Snippet, encode_tiles
from lendlake.llm.secret_scan import (
    PATTERNS,
    find_candidates,
    fit_secret_model,
    weak_label_findings,
    scan_secrets,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_text, rows_of

SECRET_KINDS = ("assign", "access", "hex")
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FINDINGS_SCHEMA = "before string, value string, after string, label int"


def find_pattern_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return sorted(spans)


def random_key(rng, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=rng.randint(28, 44)))


def random_benign_token(rng):
    words = rng.sample(
        ["report", "index", "static", "version", "images", "final", "users"], 3
    )
    return rng.choice(
        [
            f"{'/'.join(words)}/{rng.randint(1, 2030)}.html",
            ".".join(str(rng.randint(100, 255)) for _ in range(4)),
            f"get{''.join(map(str.title, words))}",
            f"{'_'.join(words)}{rng.randint(1, 99)}",
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    lines = [f'token = "{random_key(rng, "0123456789abcdef")}"' for _ in range(300)]
    lines += [random_benign_token(rng) for _ in range(600)]
    rows = [
        (f"{generate_text(5, i)} {line} {generate_text(5, -i)}",)
        for i, line in enumerate(lines)
    ]
    return fit_secret_model(
        weak_label_findings(spark.createDataFrame(rows, "text string"))
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *" =:\"'\n🙂-",
                "Token",
                "API_key",
                "to\u212aen",
                "paſſwd",
                "AKIA",
                "ABC1234",
                "0123abcd",
            ]
        ),
        max_size=40,
    ).map("".join)
)
def test_patterns_match_leftmost_and_drop_short_matches(text):
    text += " token=token=0123456789abcdef secret:x"
    (candidates,) = find_candidates([text])
    assert [c[:3] for c in candidates if c.kind < len(PATTERNS)] == find_pattern_spans(
        text
    )


def test_scans_long_filler_runs_in_linear_time():
    assert list(find_candidates([f"1 {'.' * 500_000} token{' ' * 500_000}"])) == [[]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(
        *(param.astype(float) for param in CharCnn.untrained(rng).parameters)
    )
    snippets = [
        Snippet("key: ", "a1B2c3", " é"),
        Snippet("", "hello", ""),
    ]
    labels = np.array([1, 0])

    def compute_loss():
        return np.logaddexp(0, network.logits(snippets) * (1 - 2 * labels)).mean()

    gradients = network.gradients(encode_tiles(snippets).values, labels)
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        parameter += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_model_detects_unseen_key_formats_and_ignores_benign_tokens(docs, model):
    rng = random.Random(1)
    tokens = [
        random_key(rng) if i % 2 else random_benign_token(rng) for i in range(400)
    ]
    rows = [(i, f"It says {token}. And so on") for i, token in enumerate(tokens)]
    results = rows_of(scan_secrets(docs(rows), model), "doc_id", "secrets")
    flagged = [
        ("learned", 8, 8 + len(tokens[i])) in [s[:3] for s in spans]
        for i, spans in results
    ]
    assert sum(flagged[1::2]) >= 0.97 * 200
    assert sum(flagged[::2]) <= 0.02 * 200


def test_model_ignores_uuids_and_checksums_at_required_recall(docs, model):
    rng = random.Random(3)
    texts = [
        f"request id {uuid.UUID(int=rng.getrandbits(128))} done" for _ in range(100)
    ]
    texts += [f"its checksum: {random_key(rng)} is right" for _ in range(100)]
    results = rows_of(
        scan_secrets(docs(list(enumerate(texts))), model), "doc_id", "secrets.kind"
    )
    flagged = ["learned" in kinds for _, kinds in results]
    assert not any(flagged[:100])
    assert sum(flagged[100:]) <= 10
    assert model.recall >= 0.99 and model.precision >= 0.9


def reference_probability(model, before, value, after):
    """Compute the network's calibrated probability one window at a time."""
    network = model.network
    char_ids = [0] * (16 - len(before)) + [
        *before.encode(),
        *(128 + code for code in value.encode()),
    ]
    char_ids += [*after.encode(), *[0] * 80]
    tile_scores = []
    for start in {*range(0, len(value) - 48, 48), max(len(value) - 48, 0)}:
        windows = (
            network.embeddings[char_ids[i : i + 5]] for i in range(start, start + 76)
        )
        activations = [
            window.T.ravel() @ network.kernels + network.kernel_biases
            for window in windows
        ]
        activations = np.maximum(activations, 0)
        tile_scores.append(
            [*activations.max(axis=0), *activations.mean(axis=0)] @ network.weights
        )
    return 1 / (
        1 + np.exp(-model.calibration @ [max(tile_scores) + network.bias[0], 1])
    )


def test_learned_spans_match_reference_forward_pass(docs, model):
    rng = random.Random(4)
    tokens = [random_key(rng) * (i % 4) or random_benign_token(rng) for i in range(40)]
    rows = [(i, f"It says {token} here") for i, token in enumerate(tokens)]
    for i, spans in rows_of(scan_secrets(docs(rows), model), "doc_id", "secrets"):
        probability = reference_probability(model, "It says ", tokens[i], " here")
        expected_span = (
            "learned",
            8,
            8 + len(tokens[i]),
            pytest.approx(probability, abs=1e-4),
        )
        assert spans == [expected_span] * bool(probability >= model.threshold)


def test_training_does_not_truncate_long_values(spark, monkeypatch):
    captured, original_train = [], CharCnn.trained
    monkeypatch.setattr(
        CharCnn,
        "trained",
        lambda *args: captured.extend(args[0]) or original_train(*args),
    )
    findings = [("", f"{'x' * 2000}{i}", "", i % 2) for i in range(40)]
    fit_secret_model(spark.createDataFrame(findings, FINDINGS_SCHEMA), steps=1)
    assert (
        len({snippet.value for snippet in captured} & {row[1] for row in findings}) > 20
    )


def test_lowers_threshold_to_meet_required_recall(spark):
    rng = random.Random(2)
    findings = [("", random_key(rng), "", 1) for _ in range(300)]
    findings += [
        ("", random_benign_token(rng), "", int(i % 12 == 0)) for i in range(900)
    ]
    findings_df = spark.createDataFrame(
        [*findings, (None, None, None, None)], FINDINGS_SCHEMA
    )
    low_recall_model, high_recall_model = (
        fit_secret_model(findings_df, min_recall=r, steps=60) for r in (0.5, 0.98)
    )
    assert high_recall_model.threshold < low_recall_model.threshold == 0.5
    benign_scores = high_recall_model.probabilities(
        [Snippet("", random_benign_token(rng), "") for _ in range(300)]
    )
    assert benign_scores.mean() == pytest.approx(1 / 12, abs=0.06)


def test_handles_edge_case_rows(spark, odd_docs, docs, model):
    scanned_df = scan_secrets(odd_docs, model)
    assert scanned_df.columns == odd_docs.columns
    assert rows_of(scanned_df, "size(secrets)") == [(0,)] * len(EDGE_CASE_ROWS)
    assert scan_secrets(docs([]), model).collect() == []
    assert fit_secret_model(weak_label_findings(odd_docs)) is None
    assert fit_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA)) is None
    long_key_df = docs([(1, f"{LONG_TEXT} {'0a' * 100_000}")])
    expected_span = ("hex", len(LONG_TEXT) + 1, len(LONG_TEXT) + 200_001)
    assert rows_of(scan_secrets(long_key_df), "doc_id", "secrets") == [
        (1, [(*expected_span, None)])
    ]
    assert scan_secrets(long_key_df, model).first().secrets[0][:3] == expected_span


def test_report_includes_every_pattern_match(spark, sample_dir, sample_texts):
    report = rows_of(queries.secret_spans(spark, sample_dir))
    for (doc_id, text), (*actual, spans) in zip(sample_texts, report, strict=True):
        expected = find_pattern_spans(text)
        formatted_spans = [
            f"{SECRET_KINDS[kind]}:{start}:{end}" for start, kind, end in expected
        ]
        counts = [sum(span[1] == kind for span in expected) for kind in range(3)]
        assert actual == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in spans.split(",") if span.startswith(SECRET_KINDS)
        ] == formatted_spans

"""Detect credentials in text with regex patterns, plus a character-level CNN for what they miss.

Pattern matches are always reported. Any other long token that could be a key is a candidate, which
the network scores together with its context. Scores are calibrated to probabilities on held-out
findings, and the decision threshold is lowered if necessary to reach the required recall on that
holdout set.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple
from uuid import UUID

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, regexp_count, when

from lendlake.llm.arrays import Ragged
from lendlake.llm.batches import apply_text_udf, to_struct_array
from lendlake.llm.char_cnn import CONTEXT_CHARS, CharCnn, Snippet
from lendlake.llm.corpus import text_or_empty
from lendlake.llm.learning import optimize_adam, sample_per_label, sigmoid
from lendlake.sources.folders import materialize

LEARNED = "learned"


class SecretPattern(NamedTuple):
    """A detection rule whose last capture group, the value, needs ``min_length`` characters or more.

    ``hint`` is a fast prefilter regex: a text that does not match it cannot match ``regex``.
    """

    kind: str
    regex: re.Pattern
    min_length: int
    hint: str


_KEY_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = rf"""({_KEY_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII),
        12,
        f"(?i){_KEY_NAMES}",
    ),
    SecretPattern("access", re.compile("(AKIA[A-Z0-9]+)"), 18, "AKIA"),
    SecretPattern("hex", re.compile("([0-9a-f]{16,})"), 16, "[0-9a-f]{16}"),
)
# A long token is a candidate if it has a digit or an inner capital, which ordinary words rarely do.
_TOKEN_WITHOUT_OUTER_DOTS = "([A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-])"
_LONG_TOKEN = SecretPattern(
    LEARNED, re.compile(_TOKEN_WITHOUT_OUTER_DOTS), 12, "[0-9]|[a-z][A-Z]"
)
_KINDS = [pattern.kind for pattern in (*PATTERNS, _LONG_TOKEN)]

# Common alphabets for random keys: hexadecimal, Base36, Base62 and Base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)
# Common field names for random but non-secret values, and separators between name and value.
_NON_SECRET_NAMES = (
    "id",
    "uuid",
    "commit",
    "hash",
    "checksum",
    "digest",
    "sha256",
    "md5",
    "etag",
)
_SEPARATORS = (" ", ": ", "=", " = ", '": "', '="')
_NON_SECRET_PREFIX = rf"""(?i)(^|[^a-z])({"|".join(_NON_SECRET_NAMES)})["' :=]+$"""
_UUID = "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


class Candidate(NamedTuple):
    start: int
    kind: int
    end: int
    snippet: Snippet


def find_candidates(texts: list[str]) -> Iterator[list[Candidate]]:
    """Yield each text's pattern matches and long tokens they don't cover, sorted by start and kind."""
    patterns = (*PATTERNS, _LONG_TOKEN)
    text_array = pa.array(texts, pa.string())
    hint_masks = [
        pc.match_substring_regex(text_array, pattern.hint).to_pylist()
        for pattern in patterns
    ]
    is_key_like = re.compile(_LONG_TOKEN.hint).search
    for text, *has_hint in zip(texts, *hint_masks, strict=True):
        candidates, covered = [], bytearray(len(text))
        for kind, pattern in enumerate(patterns):
            for match in pattern.regex.finditer(text) if has_hint[kind] else ():
                (start, end), value_start = match.span(), match.start(match.lastindex)
                if end - value_start < pattern.min_length:
                    continue
                if pattern is _LONG_TOKEN and not (
                    is_key_like(match[0]) and 0 in covered[start:end]
                ):
                    continue
                covered[start:end] = b"\1" * (end - start)
                before = text[max(value_start - CONTEXT_CHARS, 0) : value_start]
                after = text[end : end + CONTEXT_CHARS]
                candidates.append(
                    Candidate(
                        start, kind, end, Snippet(before, text[value_start:end], after)
                    )
                )
        yield sorted(candidates)


@dataclass(frozen=True)
class SecretModel:
    """A character-level CNN with its calibration (slope and intercept) and decision threshold.

    ``precision`` and ``recall`` are measured at the threshold on the holdout set.
    """

    network: CharCnn
    calibration: np.ndarray
    threshold: float
    precision: float
    recall: float

    def probabilities(self, snippets: list[Snippet]) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.network.logits(snippets) + intercept)


def weak_label_findings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return ``(before, value, after, label)`` for the candidates that heuristics can label.

    Use this to bootstrap a model when there are no reviewed findings yet. An assigned value or
    access key that mixes letters and digits is positive. Numbers, identifiers made of words and
    short numbers, bare UUIDs, and values named as an id or checksum are negative.
    """
    fields = ("kind", *Snippet._fields)

    def extract_candidates(texts: list[str]) -> pa.Array:
        rows = [
            [(_KINDS[c.kind], *c.snippet) for c in row]
            for row in find_candidates(texts)
        ]
        return pa.array(rows, pa.list_(pa.struct(dict.fromkeys(fields, pa.string()))))

    return_type = f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    candidates = docs.select(
        inline(
            apply_text_udf(extract_candidates, return_type, text_or_empty(text_column))
        )
    )
    char_transitions = regexp_count(
        "value", lit("[0-9][A-Za-z]|[a-z][A-Z](?![a-z]{2})")
    )
    is_credential = col("kind").isin("assign", "access")
    is_non_secret = col("value").rlike(_UUID) | col("before").rlike(_NON_SECRET_PREFIX)
    label = when(is_credential & (char_transitions >= 2), 1).when(
        ~is_credential & (is_non_secret | (char_transitions == 0)), 0
    )
    return candidates.withColumn("label", label).where("label IS NOT NULL").drop("kind")


def fit_secret_model(
    findings: DataFrame,
    *,
    rows_per_label: int = 2000,
    min_recall: float = 0.99,
    steps: int = 500,
) -> SecretModel | None:
    """Train on at most ``rows_per_label`` findings ``(before, value, after, label)`` per label.

    Values are not truncated. Findings are deduplicated and unlabelled ones are ignored. A quarter
    of the values is held out for calibration and for choosing the threshold, which is 0.5 unless
    ``min_recall`` requires a lower one. Returns None if either split is missing a class.
    """
    examples = findings.select(
        *(text_or_empty(name).alias(name) for name in Snippet._fields), "label"
    )
    examples = examples.selectExpr(
        f"right(before, {CONTEXT_CHARS}) AS before",
        "value",
        f"left(after, {CONTEXT_CHARS}) AS after",
        "int(label) AS label",
    )
    sample = sorted(
        sample_per_label(materialize(examples.distinct()), rows_per_label).collect()
    )
    splits = {
        (is_holdout, label): [] for is_holdout in (False, True) for label in (0, 1)
    }
    for row in sample:
        splits[zlib.crc32(row.value.encode()) % 4 == 0, row.label].append(
            Snippet(*row[:3])
        )
    if not all(splits.values()):
        return None

    network = CharCnn.trained(
        *_augment_examples(splits[False, 0], splits[False, 1], seed=0), steps
    )
    snippets, labels = _augment_examples(splits[True, 0], splits[True, 1], seed=1)
    logits = network.logits(snippets)
    slope, intercept = calibration = _fit_platt_scaling(logits, labels)
    probabilities = sigmoid(slope * logits + intercept)
    is_secret = labels == 1
    threshold = min(
        0.5,
        float(np.quantile(probabilities[is_secret], 1 - min_recall, method="lower")),
    )
    is_reported = probabilities >= threshold
    precision = float(is_secret[is_reported].mean())
    recall = float(is_reported[is_secret].mean())
    return SecretModel(network, calibration, threshold, precision, recall)


def _augment_examples(
    negatives: list[Snippet], positives: list[Snippet], seed: int
) -> tuple[list[Snippet], np.ndarray]:
    """Return examples and labels, adding a synthetic positive and a hard negative per secret.

    Known secrets tend to come from a few patterns. Without variants in other alphabets and contexts,
    the network would only relearn those patterns. Without hard negatives (UUIDs and values named as
    an id or checksum), it would classify every random string as a secret.
    """
    rng = np.random.default_rng(seed)
    variants = []
    hard_negatives = []
    for secret in positives:
        alphabet = list(rng.choice(_KEY_ALPHABETS))
        length = rng.integers(min(20, len(secret.value)), len(secret.value) + 1)
        context = negatives[rng.integers(len(negatives))]
        before = re.sub(_NON_SECRET_PREFIX, " ", context.before)
        variants.append(
            Snippet(before, "".join(rng.choice(alphabet, length)), context.after)
        )

        prefix = f"{before}{rng.choice(_NON_SECRET_NAMES)}{rng.choice(_SEPARATORS)}"
        uuid = str(UUID(bytes=rng.bytes(16), version=4))
        overrides = [
            {"before": prefix},
            {"value": uuid},
            {"before": prefix, "value": uuid},
        ]
        hard_negatives.append(
            variants[-1]._replace(**rng.choice(overrides, p=[0.6, 0.3, 0.1]))
        )
    snippets = [*negatives, *hard_negatives, *positives, *variants]
    return snippets, np.repeat(
        [0, 1], [len(negatives) + len(positives), 2 * len(positives)]
    )


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the slope and intercept of a logistic regression on smoothed labels (Platt 1999)."""
    n_negative, n_positive = np.bincount(labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    weights = np.array([1.0, 0.0])
    optimize_adam(
        [weights],
        lambda: [(sigmoid(inputs @ weights) - targets) @ inputs],
        steps=400,
        rate=0.05,
    )
    return weights


def scan_secrets(
    docs: DataFrame, model: SecretModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``(kind, start, end, probability)``, with no shuffle.

    Spans are end-exclusive code point offsets, sorted by start and then in ``PATTERNS`` order.
    Findings detected only by the network have the kind ``learned``. Without a model, only pattern
    matches are reported and probabilities are null. Null and empty texts get an empty array, and
    duplicate rows get identical results. Texts and secrets are never truncated, and empty input
    gives empty output. Secret values are not copied into the new column.
    """

    def scan_batch(texts: list[str]) -> pa.Array:
        candidates = [
            (row, *c)
            for row, matches in enumerate(find_candidates(texts))
            for c in matches
        ]
        locations = np.array([c[:4] for c in candidates], np.int32)
        rows, starts, kinds, ends = locations.reshape(-1, 4).T
        is_reported = kinds < len(PATTERNS)
        probabilities = np.full(len(candidates), np.nan)
        if model:
            probabilities = model.probabilities([c[4] for c in candidates])
            is_reported |= probabilities >= model.threshold
        spans = to_struct_array(
            kind=pa.array(_KINDS).take(kinds),
            start=starts,
            end=ends,
            probability=pa.array(probabilities, from_pandas=True),
        )
        counts = np.bincount(rows[is_reported], minlength=len(texts))
        return Ragged.of_lengths(spans.filter(is_reported), counts).to_arrow()

    return_type = (
        "array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return docs.withColumn(
        "secrets", apply_text_udf(scan_batch, return_type, text_or_empty(text_column))
    )

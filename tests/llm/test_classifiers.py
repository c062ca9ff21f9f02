import re
import zlib
from collections import Counter
from itertools import pairwise

import duckdb
import numpy as np
import pytest

from lendlake.llm import queries
from lendlake.llm.learning import clean_binary_labels, sample_per_label
from lendlake.llm.quality import (
    STATISTICS,
    QualityModel,
    fit_quality,
    score_quality,
    compute_statistics,
)
from lendlake.llm.subwords import Bags
from lendlake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TEXT,
    replace_words,
    held_out_recall_by_class,
    generate_text,
    rows_of,
    register_tables,
)

# Synthetic words that stand in for toxic terms.
TOXIC_WORDS = ("vexwhoozy", "chawjyvyx")


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id long, toxic int, quality int",
    )


def make_toxicity_rows():
    return [
        (i, f"{generate_text(60, i)} {TOXIC_WORDS[i % 2] * (i % 5 == 0)}")
        for i in range(400)
    ]


@pytest.mark.parametrize(
    ("report", "label", "least_rates"),
    [
        (queries.toxicity_scores, "toxic", (0.9, 0.99)),
        (queries.quality_scores, "quality", (0.99, 0.98)),
    ],
)
def test_held_out_recall_meets_minimum(spark, sample_data, report, label, least_rates):
    data_dir = str(sample_data / "sf0.1")
    true_labels = dict(
        register_tables(duckdb.connect(), data_dir)
        .sql(f"SELECT doc_id, {label} FROM labels")
        .fetchall()
    )
    assert np.greater_equal(
        held_out_recall_by_class(report(spark, data_dir), true_labels), least_rates
    ).all()


@pytest.mark.parametrize(
    ("report", "threshold"),
    [(queries.toxicity_scores, 0.5), (queries.quality_scores, 0.3)],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, sample_db, tmp_path, report, threshold
):
    scores = rows_of(report(spark, sample_dir))
    held_out_ids = [
        doc_id for doc_id, *_ in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [row[0] for row in scores if row[1]] == held_out_ids
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in scores
    )
    flip_expr = f"list_contains({held_out_ids}, doc_id)::int"
    projections = {
        "labels": f"doc_id, xor(toxic, {flip_expr}) AS toxic, xor(quality, {flip_expr}) AS quality",
        "documents": "doc_id, text",
    }
    for table, columns in projections.items():
        sample_db.execute(
            f"COPY (SELECT {columns} FROM {table}) TO '{tmp_path}/{table}.parquet'"
        )
    rerun_scores = rows_of(report(spark, str(tmp_path)))
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-3
    )


def test_drops_invalid_labels_and_caps_samples_per_label(labels):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    valid_df = clean_binary_labels(labels(rows), "doc_id", "toxic")
    assert rows_of(valid_df) == [(1, 1), (5, 0), (6, 0), (7, 0)]
    assert rows_of(sample_per_label(valid_df, 2), "label") == [(0,), (0,), (1,)]


def reference_ngram_buckets(word):
    """Return the hash bucket of each 3- to 6-character n-gram of the space-padded word."""
    buckets, padded = [], f" {word} "
    for start in range(len(padded)):
        state = 0
        for size, char in enumerate(padded[start : start + 6], 1):
            state = ((state ^ state >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            buckets += [state >> 12] * (size >= 3)
    return buckets


def reference_toxicity(model, text):
    """Compute the softmax toxicity score from the text's mean embedding, one word at a time."""
    burst_counts, latest_bursts = Counter(), {}
    for position, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
        first, last = latest_bursts.get(word, (position, position))
        latest_bursts[word] = first if position - last <= 6 else position, position
        burst_counts[word, latest_bursts[word][0]] += 1
    embedding_sum = np.zeros(len(model.weights))
    normalizer = 1500
    for (word, _), count in burst_counts.items():
        embedding_sum += (1 + np.log(count)) * model.embeddings[
            reference_ngram_buckets(word)
        ].sum(axis=0)
        normalizer += count * len(reference_ngram_buckets(word))
    exp_logits = np.exp(
        3000 * embedding_sum / normalizer @ model.weights + model.biases
    )
    return exp_logits[1] / exp_logits.sum()


def test_subwords_are_character_ngrams_of_padded_words():
    bags = Bags.of([["Abc, de"], ["de\nABC!", ""]])
    expected = sorted(reference_ngram_buckets("abc") + reference_ngram_buckets("de"))
    assert len(expected) == 5 + 3 + 1
    assert [sorted(bags.buckets_of(row)) for row in range(3)] == [
        expected,
        expected,
        [],
    ]


def test_toxicity_detects_unseen_misspellings_and_matches_reference_softmax(
    docs, labels
):
    rows = make_toxicity_rows()
    labels_df = labels([(i, int(i % 5 == 0)) for i, _ in rows])
    model = fit_toxicity(
        docs(rows), labels_df, training=TrainingConfig(rows_per_label=100)
    )
    texts = [
        f"{generate_text(30, 999)} {word}"
        for word in ("", "VEXWHOOOZY!", "chawjyvix", "vexwh0ozy")
    ]
    assert (model.scores(texts) >= 0.5).tolist() == [False, True, True, True]
    texts += ["", "No no no, NO! " * 3 + generate_text(9, 1) + " no", rows[5][1]]
    scored = rows_of(
        score_toxicity(docs(list(enumerate(texts))), model), "doc_id", "toxicity"
    )
    expected = [reference_toxicity(model, text) for text in texts]
    assert [score for _, score in scored] == pytest.approx(expected, abs=1e-4)


def test_shard_averaged_model_has_embeddings_for_training_ngrams(docs, labels):
    rows = make_toxicity_rows()
    labels_df = labels([(i, int(i % 5 == 0)) for i, _ in rows])
    model = fit_toxicity(
        docs(rows), labels_df, training=TrainingConfig(shard_bytes=50_000)
    )
    texts = [f"{generate_text(30, 999)} {word}" for word in ("", *TOXIC_WORDS)]
    assert (model.scores(texts) >= 0.5).tolist() == [False, True, True]
    seen_buckets = Bags.of([[text for _, text in rows]]).spellings.values
    assert model.embeddings[np.unique(seen_buckets)].any(axis=1).mean() > 0.99


@pytest.mark.parametrize(
    ("report", "scorer", "column", "threshold"),
    [
        (queries.toxicity_scores, "score_toxicity", "toxicity", 0.5),
        (queries.quality_scores, "score_quality", "quality_score", 0.3),
    ],
)
def test_score_at_threshold_predicts_positive_class(
    spark, sample_data, monkeypatch, report, scorer, column, threshold
):
    scores = [(1, threshold), (2, float(np.nextafter(threshold, 0)))]
    scored_df = spark.createDataFrame(scores, f"doc_id long, {column} double")
    monkeypatch.setattr(queries, scorer, lambda docs, model: scored_df)
    predictions_df = report(spark, str(sample_data / "sf0.001"))
    assert rows_of(predictions_df, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_toxic_near_duplicates_do_not_dominate_training(docs, labels):
    near_duplicates = [
        (1000 + i, f"{replace_words(TEXT, i % 120, tag=str(i))} {TOXIC_WORDS[0]}")
        for i in range(300)
    ]
    rows = make_toxicity_rows() + near_duplicates
    labels_df = labels([(i, int(i % 5 == 0 or i >= 1000)) for i, _ in rows])
    model = fit_toxicity(docs(rows), labels_df)
    assert (
        model.scores([TEXT, f"{generate_text(30, 999)} {TOXIC_WORDS[1]}"]) >= 0.5
    ).tolist() == [False, True]


def test_quality_score_is_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(shift, 1, (size, 3)) @ rng.normal(size=(3, 3))
        for shift, size in ((0, 50), (1, 150))
    ]
    augmented = [np.column_stack([np.ones(len(points)), points]) for points in classes]
    model = QualityModel.from_moments(np.array([x.T @ x for x in augmented]), 0.3, 0.2)

    class_covs = [np.cov(points.T, bias=True) for points in classes]
    pooled = 0.25 * class_covs[0] + 0.75 * class_covs[1]
    test_points = rng.normal(size=(20, 3))
    densities = []
    for points, covariance in zip(classes, class_covs, strict=True):
        shrunk = 0.8 * (0.7 * covariance + 0.3 * pooled) + np.diag(
            0.2 * np.diag(pooled) + 1e-4
        )
        centered = test_points - points.mean(axis=0)
        exponent = -0.5 * (centered @ np.linalg.inv(shrunk) * centered).sum(axis=1)
        densities.append(
            (len(points) + 1) * np.exp(exponent) / np.sqrt(np.linalg.det(shrunk))
        )
    assert model.probabilities(test_points) == pytest.approx(
        densities[1] / sum(densities)
    )


def reference_text_statistics(text):
    """Compute the quality statistics of a text, one character at a time."""
    words = text.lower().split()
    non_whitespace = "".join(text.split())
    trigrams = [
        tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]

    def is_punctuation(char):
        return char in ".,;:?'\"()-‘’“”、。"

    def is_symbol(char):
        return not (char.isalnum() or is_punctuation(char))

    def arcsine_share(count, items):
        return np.arcsin(np.sqrt(count / (len(items) + 2)))

    predicates = (str.isupper, str.isdigit, is_punctuation, is_symbol)
    return (
        np.log1p(len(words)),
        np.log((len(non_whitespace) + 5) / (len(words) + 1)),
        np.log1p(len(words) / (text.count("\n") + 1)),
        *(
            arcsine_share(sum(map(predicate, non_whitespace)), non_whitespace)
            for predicate in predicates
        ),
        arcsine_share(sum(is_symbol(word[-1]) for word in words), words),
        arcsine_share(len(words) - len(set(words)), words),
        arcsine_share(sum(a == b for a, b in pairwise(words)), words),
        arcsine_share(len(trigrams) - len(set(trigrams)), trigrams),
    )


def test_quality_scores_match_reference_end_to_end(docs, labels):
    suffixes = (
        "",
        "Yes, so.",
        "BUY 24 now!",
        "no no no no",
        "a b c a b c",
        "#1 (new)",
        "\n\nEnd?",
    )
    rows = [
        (i, f"{generate_text(10 + i % 23, i, 3 + i % 5)} {suffixes[i % 7]}")
        for i in range(120)
    ]
    rows += [(120, ""), (121, None)]
    label_by_id = {i: int(i % 7 < 2 or i % 4 == 0) for i in range(100)}
    model = fit_quality(docs(rows), labels(label_by_id.items()))
    scored = rows_of(score_quality(docs(rows), model), "doc_id", "quality_score")

    features = [reference_text_statistics(text or "") for _, text in rows]
    classes = [
        np.array([*{features[i] for i in label_by_id if label_by_id[i] == label}])
        for label in (0, 1)
    ]
    class_covs = [np.cov(members.T, bias=True) for members in classes]
    pooled = np.average(class_covs, axis=0, weights=list(map(len, classes)))
    log_densities = []
    for members, covariance in zip(classes, class_covs, strict=True):
        shrunk = 0.9 * (covariance + pooled) / 2 + np.diag(0.1 * np.diag(pooled) + 1e-4)
        centered = features - members.mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk) * centered).sum(axis=1)
        log_densities.append(
            np.log(len(members) + 1) - (distances + np.linalg.slogdet(shrunk)[1]) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert ((expected > 0.05) & (expected < 0.95)).sum() > 20
    assert [score for _, score in scored] == pytest.approx(expected, abs=1e-6)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = ["no no NO way! 12\nway", "way", "", TEXT]
    batch_stats = compute_statistics(texts)
    assert batch_stats == pytest.approx(
        np.vstack([compute_statistics([text]) for text in texts])
    )
    shares = dict(zip(STATISTICS, np.sin(batch_stats[0]) ** 2, strict=True))
    assert (
        shares["stuttered_word_share"]
        == shares["repeated_word_share"]
        == pytest.approx(2 / 8)
    )
    assert shares["upper_case_share"] == shares["digit_share"] == pytest.approx(2 / 17)


@pytest.mark.parametrize(
    ("fit", "score", "column"),
    [
        (fit_toxicity, score_toxicity, "toxicity"),
        (fit_quality, score_quality, "quality_score"),
    ],
)
@pytest.mark.parametrize(
    "marks", [[], [(4, 0)], [(1, 0), (4, 1), (6, 0), (7, 1), (None, 1)]]
)
def test_handles_edge_case_rows_and_labels(
    odd_docs, docs, labels, fit, score, column, marks
):
    model = fit(odd_docs, labels(marks))
    scored_df = score(odd_docs, model)
    assert len(scored_df.columns) == len(odd_docs.columns)
    scores = rows_of(scored_df, "xxhash64(coalesce(text, ''))", column)
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= value <= 1 and value == pytest.approx(dict(scores)[text_hash])
        for text_hash, value in scores
    )
    assert score(docs([]), model).collect() == []


def test_model_trained_on_empty_input_drops_no_rows(odd_docs, docs, labels):
    filtered_df = drop_toxic(odd_docs, fit_toxicity(docs([]), labels([])))
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )


def test_driver_fetches_one_model_in_small_rows_regardless_of_shard_count(
    docs, labels, monkeypatch
):
    docs_df = docs(make_toxicity_rows())
    labels_df = labels([(i, int(i % 5 == 0)) for i, _ in make_toxicity_rows()])
    original_iterator = type(docs_df).toLocalIterator
    row_sizes = []

    def record_row_sizes(df):
        for row in original_iterator(df):
            row_sizes[-1].append(
                sum(len(value) for value in row if not isinstance(value, int))
            )
            yield row

    monkeypatch.setattr(type(docs_df), "toLocalIterator", record_row_sizes)
    for shard_bytes in (1 << 20, 50_000):
        row_sizes.append([])
        fit_toxicity(
            docs_df,
            labels_df,
            training=TrainingConfig(shard_bytes=shard_bytes, steps=2),
        )
    single_shard_sizes, multi_shard_sizes = row_sizes
    assert sum(multi_shard_sizes) == sum(single_shard_sizes)
    assert max(multi_shard_sizes) < 1 << 20

"""A toxicity classifier over bags of subwords (Joulin et al., EACL 2017).

Each text is represented as a bag of its words' character n-grams, with word boundaries marked. The
mean n-gram embedding feeds a linear softmax layer, and both layers are trained jointly. An unseen
misspelling still shares most n-grams, and therefore most embeddings, with the correct spelling.

Every n-gram is hashed to a bucket, and every bucket has an embedding. A few words can make a long
text toxic, so their signal is weak relative to the noise from the rest. Embeddings are therefore
regularized more strongly when there is less evidence linking their n-grams to toxic samples.

Tasks train on shards of the sample, their models are averaged (Zinkevich et al., NIPS 2010), and
the softmax is calibrated on the full sample. Per-shard counts and models are also merged on the
executors, by block of buckets, so the driver collects a single model in small chunks regardless of
the number of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, octet_length, xxhash64

from lendlake.functions.sql import exprs
from lendlake.llm.arrays import Ragged, Words, mix64
from lendlake.llm.batches import apply_text_udf, iter_chunk_slices, decode_strings
from lendlake.llm.corpus import Corpus, text_or_empty
from lendlake.llm.learning import (
    clean_binary_labels,
    optimize_adam,
    sample_per_label,
    sigmoid,
)
from lendlake.llm.subwords import NUM_BUCKETS, Bags
from lendlake.sources.folders import materialize, drop_scratch_tables

_SKETCH_WORDS = 5
_SKETCH_FACTORS = mix64(np.arange(1, 5)) | 1
_MIN_TOXIC_SKEW = 0.02
# A two-class softmax depends only on the difference between its logits.
_CONTRAST = np.array([-1, 1], np.float32)
# Counts and models are serialized as one row per block of buckets. Model rows include the softmax.
_BUCKETS_PER_BLOCK = 1 << 13
_NUM_BLOCKS = NUM_BUCKETS // _BUCKETS_PER_BLOCK
_COUNTS_SCHEMA = "block bigint, counts binary"
_SHARD_MODEL_SCHEMA = (
    "block bigint, shard int, places binary, embeddings binary, softmax binary"
)
_MODEL_SCHEMA = "block bigint, embeddings binary, softmax binary"
# Collect the model in chunks because the driver holds several copies of the data it fetches.
_MODEL_CHUNKS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``rows_per_label`` caps the random sample of labelled documents, which are read in full. Each
    task trains on about ``shard_bytes`` of text. ``half_significance`` is the G statistic at which
    shrinkage halves a bucket's weight.
    """

    rows_per_label: int = 12_000
    shard_bytes: int = 4 << 20
    half_significance: float = 16.0
    dimensions: int = 8
    weight_decay: float = 1e-5
    steps: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per n-gram bucket, and a softmax layer over (clean, toxic)."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.logits(texts))

    @cached_property
    def logits(self) -> partial[np.ndarray]:
        """A function that computes toxicity log odds from the texts' mean embeddings.

        Pooling and projection are both linear, so projecting first lets tasks work with a single
        scalar per bucket.
        """
        per_bucket = self.embeddings @ (self.weights @ _CONTRAST)
        return partial(_compute_logits, per_bucket, self.biases @ _CONTRAST)


def _compute_logits(
    per_bucket: np.ndarray, bias: float, texts: list[str]
) -> np.ndarray:
    return Bags.of([texts]).means(per_bucket) + float(bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a classifier on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Null and conflicting labels are ignored, and duplicate and near-duplicate texts count roughly
    once. If a class has no examples, the model predicts the smoothed toxic rate for every text.
    With no examples at all, it classifies nothing as toxic.
    """
    valid_labels = materialize(clean_binary_labels(labels, id_column, label_column))
    sampled_labels = broadcast(sample_per_label(valid_labels, training.rows_per_label))
    labelled_docs = (
        Corpus(docs, id_column, text_column).by_id().join(sampled_labels, "doc_id")
    )
    sample = _deduplicate_by_minhash(labelled_docs.select("text", "label").distinct())
    class_counts = _count_labels(sample)
    prior = _count_labels(valid_labels) + [2, 1]
    prior = prior / prior.sum()
    if class_counts.all():
        model = _average_models(
            _train_shard_models(sample, class_counts, prior, training),
            training.dimensions,
        )
        model = _calibrate_model(model, sample, prior / class_counts)
    else:
        shapes = (NUM_BUCKETS, training.dimensions), (training.dimensions, 2)
        model = ToxicityModel(
            *(np.zeros(shape, np.float32) for shape in shapes), np.log(prior)
        )
    drop_scratch_tables(valid_labels, sample)
    return model


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Drop texts that share a label and any MinHash value with a text that has a lower row hash.

    Otherwise a toxic text with many near-duplicates would make all its n-grams look significant.
    """

    def compute_minhashes(texts: list[str]) -> pa.Array:
        shingles = Words.of(texts).shingles(_SKETCH_WORDS)
        permuted_hashes = shingles.values * _SKETCH_FACTORS[:, None]
        has_shingles = shingles.lengths > 0
        minima = np.minimum.reduceat(
            permuted_hashes, shingles.bounds[:-1][has_shingles], axis=1
        )
        return Ragged.of_lengths(
            minima.T.ravel(), has_shingles * len(_SKETCH_FACTORS)
        ).to_arrow()

    sketch = apply_text_udf(compute_minhashes, "array<bigint>", col("text"))
    hashed = materialize(
        sample.withColumns({"sketch": sketch, "lot": xxhash64("text", "label")})
    )
    minhashes = hashed.selectExpr("lot", "label", "explode(sketch) AS minhash")
    ranked = minhashes.selectExpr(
        "lot", "min(lot) OVER (PARTITION BY label, minhash) AS first"
    )
    deduplicated = hashed.join(
        broadcast(ranked.filter("lot > first")), "lot", "left_anti"
    )
    result = materialize(deduplicated.select("lot", "text", "label"))
    drop_scratch_tables(hashed)
    return result


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*exprs("count_if(label = 0)", "count_if(label = 1)")).first()
    )


def _train_shard_models(
    sample: DataFrame,
    class_counts: np.ndarray,
    prior: np.ndarray,
    training: TrainingConfig,
) -> DataFrame:
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0]
    num_shards = total_bytes // training.shard_bytes + 1
    sharded = sample.withColumn("shard", expr(f"int(pmod(lot, {num_shards}))"))
    sharded = sharded.repartitionById(num_shards, "shard").sortWithinPartitions("lot")
    bucket_weights = sample.sparkSession.sparkContext.broadcast(
        _compute_bucket_weights(sharded, class_counts, training)
    )
    # Weight each class by its prior over all labels, regardless of its sample size.
    train = partial(
        _train_partition,
        bucket_weights,
        num_shards * prior / class_counts,
        np.log(prior),
        training,
    )
    return sharded.mapInArrow(train, _SHARD_MODEL_SCHEMA)


def _compute_bucket_weights(
    sample: DataFrame, class_counts: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Weight each bucket from 0 to 1 by the size and significance of its skew toward toxic texts.

    No word makes a text harmless, so buckets skewed toward clean texts get very little weight.
    """

    def compute_block_weights(partials: pa.Table) -> pa.Table:
        doc_freqs = sum(
            np.frombuffer(counts, np.float32)
            for counts in partials["counts"].to_pylist()
        )
        weights = _weights_from_counts(doc_freqs.reshape(2, -1), class_counts, training)
        return pa.table(
            {"block": partials["block"][:1], "factors": [weights.tobytes()]}
        )

    counts = sample.mapInArrow(_count_document_frequencies, _COUNTS_SCHEMA).groupBy(
        "block"
    )
    bucket_weights = np.zeros((_NUM_BLOCKS, _BUCKETS_PER_BLOCK), np.float32)
    for row in counts.applyInArrow(
        compute_block_weights, "block bigint, factors binary"
    ).toLocalIterator():
        bucket_weights[row.block] = np.frombuffer(row.factors, np.float32)
    return bucket_weights.ravel()


def _weights_from_counts(
    doc_freqs: np.ndarray, class_counts: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute bucket weights from document frequencies in the clean and toxic samples."""

    def log_likelihood(counts: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / total) for n in (counts, total - counts)
        )

    unpooled_log_likelihood = sum(map(log_likelihood, doc_freqs, class_counts))
    g_statistic = 2 * (
        unpooled_log_likelihood
        - log_likelihood(doc_freqs.sum(axis=0), class_counts.sum())
    )
    clean_rate, toxic_rate = doc_freqs / class_counts[:, None].astype(np.float32)
    skew = np.maximum(
        (toxic_rate - clean_rate) / np.maximum(toxic_rate, 1 / class_counts[1]),
        _MIN_TOXIC_SKEW,
    )
    odds = (g_statistic / training.half_significance) ** 2
    return (skew**2 * odds / (1 + odds)).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each bucket."""
    counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            bags = Bags.of([decode_strings(batch["text"][chunk])])
            for row, label in enumerate(batch["label"][chunk].to_pylist()):
                # NumPy advanced indexing increments a duplicate index only once.
                counts[label][bags.buckets_of(row)] += 1
    if counts.any():
        for block, block_counts in enumerate(np.hsplit(counts, _NUM_BLOCKS)):
            yield pa.record_batch(
                {"block": [block], "counts": [block_counts.tobytes()]}
            )


def _train_partition(
    freedom: Broadcast,
    importance: np.ndarray,
    biases: np.ndarray,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a model on one partition and yield it as ``_SHARD_MODEL_SCHEMA`` rows.

    ``freedom`` holds the bucket weights and ``importance`` the class weights. All partitions use
    the same softmax initialization so their models can be averaged.
    """
    if not (batch_list := list(batches)):
        return
    shard = pa.concat_batches(batch_list)
    texts = shard["text"]
    labels = shard["label"].to_numpy()
    buckets, bags = Bags.of(
        decode_strings(texts[chunk]) for chunk in iter_chunk_slices(texts)
    ).renumbered()
    bucket_weights = freedom.value[buckets]
    decay = training.weight_decay
    raw_embeddings = np.zeros((training.dimensions, len(buckets)), np.float32)
    weights = (
        np.random.default_rng(0)
        .normal(0, 0.5, (training.dimensions, 2))
        .astype(np.float32)
    )
    biases = biases.astype(np.float32)

    def compute_gradients() -> list[np.ndarray]:
        direction = weights @ _CONTRAST
        logits = (
            bags.means(bucket_weights * (direction @ raw_embeddings))
            + biases @ _CONTRAST
        )
        errors = (sigmoid(logits) - labels) * importance[labels]
        bucket_grads = bucket_weights * bags.totals(errors, len(buckets)).astype(
            np.float32
        )
        return [
            np.outer(direction, bucket_grads) + decay * raw_embeddings,
            np.outer(raw_embeddings @ bucket_grads, _CONTRAST) + decay * weights,
            errors.sum() * _CONTRAST,
        ]

    optimize_adam(
        [raw_embeddings, weights, biases], compute_gradients, training.steps, rate=0.05
    )
    embeddings = (bucket_weights * raw_embeddings).T
    bounds = np.searchsorted(buckets, _BUCKETS_PER_BLOCK * np.arange(_NUM_BLOCKS + 1))
    offsets = buckets % _BUCKETS_PER_BLOCK
    softmax = np.vstack([weights, biases])
    for block, (start, end) in enumerate(pairwise(bounds)):
        values = [
            [array.tobytes()]
            for array in (offsets[start:end], embeddings[start:end], softmax)
        ]
        names = ["block", "shard", "places", "embeddings", "softmax"]
        yield pa.record_batch([[block], shard["shard"][:1], *values], names)


def _average_models(shard_models: DataFrame, dimensions: int) -> ToxicityModel:
    """Average the softmax over all shards, and each embedding over the shards that contain it."""

    def average_block(partials: pa.Table) -> pa.Table:
        totals, shard_counts = (
            np.zeros((_BUCKETS_PER_BLOCK, n), np.float32) for n in (dimensions, 1)
        )
        softmaxes = []
        for shard in partials.sort_by("shard").to_pylist():
            offsets = np.frombuffer(shard["places"], np.int32)
            totals[offsets] += np.frombuffer(shard["embeddings"], np.float32).reshape(
                -1, dimensions
            )
            shard_counts[offsets] += 1
            softmaxes.append(np.frombuffer(shard["softmax"], np.float32))
        means = {
            "embeddings": totals / np.maximum(shard_counts, 1),
            "softmax": np.mean(softmaxes, 0),
        }
        serialized = {name: [values.tobytes()] for name, values in means.items()}
        return pa.table({"block": partials["block"][:1], **serialized})

    blocks = shard_models.repartition(_MODEL_CHUNKS, "block").groupBy("block")
    embeddings = np.zeros((_NUM_BLOCKS, _BUCKETS_PER_BLOCK * dimensions), np.float32)
    for row in blocks.applyInArrow(average_block, _MODEL_SCHEMA).toLocalIterator():
        embeddings[row.block] = np.frombuffer(row.embeddings, np.float32)
        softmax = np.frombuffer(row.softmax, np.float32).reshape(-1, 2).copy()
    return ToxicityModel(
        embeddings.reshape(NUM_BUCKETS, dimensions), softmax[:-1], softmax[-1]
    )


def _calibrate_model(
    model: ToxicityModel, sample: DataFrame, importance: np.ndarray
) -> ToxicityModel:
    """Refit the softmax scale and biases, since the averaged model is less noisy than any shard's."""
    scored = sample.select(_log_odds(model, "text"), "label").toArrow()
    logits, labels = (column.to_numpy() for column in scored.columns)
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.array([1.0, 0.0])

    def compute_gradients() -> list[np.ndarray]:
        errors = (sigmoid(inputs @ coefficients) - labels) * importance[labels]
        return [errors @ inputs + (coefficients - [1, 0]) / len(labels)]

    optimize_adam([coefficients], compute_gradients, steps=300, rate=0.05)
    slope, intercept = coefficients.astype(np.float32)
    biases = slope * model.biases + intercept * _CONTRAST / 2
    return ToxicityModel(model.embeddings, slope * model.weights, biases)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, the probability that the full text is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    are scored like a text with no known n-grams. Texts are never truncated, and empty input
    produces empty output.
    """
    return docs.withColumn("toxicity", _toxicity_score(model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    return docs.filter(_toxicity_score(model, text_column) < threshold)


def _toxicity_score(model: ToxicityModel, text_column: str) -> Column:
    return 1 / (1 + exp(-_log_odds(model, text_column)))


def _log_odds(model: ToxicityModel, text_column: str) -> Column:
    predict_logits = model.logits
    return apply_text_udf(
        lambda texts: pa.array(predict_logits(texts)),
        "double",
        text_or_empty(text_column),
    )

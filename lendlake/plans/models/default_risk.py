"""Versioned application scorecard that predicts default probability from approval-time features."""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from lendlake.functions.sql import literal
from lendlake.plans.decisions.evidence import VALID_BUREAU_SCORE, VALID_FRAUD_SCORE
from lendlake.plans.provisions.outcomes import approvals_with_outcome
from lendlake.sources.folders import materialize, create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import TableSpec

# Features are non-null and near 0 for a typical applicant. Missing scores have indicator features.
FEATURES = {
    "bureau": f"(coalesce({VALID_BUREAU_SCORE}, 650) - 650) / 100",
    "bureau_missing": f"int({VALID_BUREAU_SCORE} IS NULL)",
    "arrears": "least(greatest(arrears_count, 0), 3)",
    "fraud": f"(coalesce({VALID_FRAUD_SCORE}, 250) - 250) / 150",
    "fraud_missing": f"int({VALID_FRAUD_SCORE} IS NULL)",
    "amount": "log10(greatest(original_amount_aed, 1)) - 3.5",
    "revolving": "int(term_months IS NULL)",
}

# L2 penalty in pseudo-observations, so regularization weakens as the training set grows.
PRIOR_STRENGTH = 10.0

MODELS = TableSpec(
    "models/default_probability",
    columns="""
        model_version string, trained_before date, intercept double, weights map<string, double>,
        train_rows bigint, train_defaults bigint, test_rows bigint, test_defaults bigint,
        test_auc double""",
)


def _probability_sql(intercept: float, weights: dict[str, float]) -> str:
    terms = (
        f"{literal(weight)} * {feature}" for feature, weight in sorted(weights.items())
    )
    return f"1 / (1 + exp(-({' + '.join([literal(intercept), *terms])})))"


def _train(examples: DataFrame) -> dict:
    """Fit a logistic regression on the training split and evaluate it on the test split."""
    counts = {
        (r.split, r.label): r["count"]
        for r in examples.groupBy("split", "label").count().collect()
    }
    (train_negatives, train_positives), (test_negatives, test_positives) = (
        (counts.get((split, 0), 0), counts.get((split, 1), 0))
        for split in ("train", "test")
    )
    # Fall back to the smoothed default rate if either class is missing from the training split.
    intercept = log((train_positives + 0.5) / (train_negatives + 0.5))
    weights = {}
    test_auc = None
    if train_negatives and train_positives:
        train_df = examples.filter("split = 'train'").select(
            "label", array_to_vector(array(*FEATURES)).alias("features")
        )
        model = LogisticRegression(
            regParam=PRIOR_STRENGTH / (train_negatives + train_positives), maxIter=50
        ).fit(train_df)
        # Publish six decimals, which also masks floating-point noise from task summation order.
        intercept = round(model.intercept, 6)
        weights = {
            f: round(w, 6)
            for f, w in zip(FEATURES, model.coefficients.tolist(), strict=True)
        }
    if test_negatives and test_positives:
        predictions = examples.filter("split = 'test'").selectExpr(
            "label", f"{_probability_sql(intercept, weights)} AS rawPrediction"
        )
        test_auc = BinaryClassificationEvaluator().evaluate(predictions)
    return {
        "intercept": intercept,
        "weights": weights,
        "train_rows": train_negatives + train_positives,
        "train_defaults": train_positives,
        "test_rows": test_negatives + test_positives,
        "test_defaults": test_positives,
        "test_auc": test_auc,
    }


def default_probability_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = date(2025, 6, 1),
    model_version: str | None = None,
) -> DataFrame:
    """Train a probability of default model on approval-time features and score the accounts.

    Accounts opened on or after ``test_from`` are held out. The model and its test metrics are saved
    by version, and scoring uses the saved model. An existing version is not retrained.
    """
    lake = Lake(spark, input_dir, output_dir)
    version = model_version or new_run_id()
    examples = materialize(
        approvals_with_outcome(
            lake, "bureau_score", "arrears_count", "fraud_score"
        ).selectExpr(
            "account_id",
            f"IF(origination_date < {literal(test_from)}, 'train', 'test') AS split",
            "int(defaulted) AS label",
            *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
        )
    )
    model_table = lake.stored(MODELS)
    if (model_df := model_table.batch(version)) is None:
        model_record = {
            "model_version": version,
            "trained_before": test_from,
            **_train(examples),
        }
        model_df = model_table.append(
            create_small_df(spark, [model_record], MODELS.columns), batch=version
        )
    model = model_df.first()
    probability_expr = _probability_sql(model.intercept, model.weights)
    return examples.selectExpr(
        "account_id", "split", "label", f"{probability_expr} AS probability"
    )

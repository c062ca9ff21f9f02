"""Evaluate automatic identity matches against manual reviews."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.proportions import wilson_interval
from lendlake.functions.sql import exprs
from lendlake.operators.picks import latest_per_key
from lendlake.plans.identity.matching import match_known_customers
from lendlake.plans.models.linkage import identity_probabilistic_match
from lendlake.sources.lake import Lake


def latest_conclusive_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest conclusive review per observation as ``(observation_id, customer_keys)``."""
    conclusive = reviews.filter("customer_keys IS NOT NULL")
    latest = latest_per_key(
        conclusive, ["observation_id"], ["reviewed_at", "review_id"]
    )
    return latest.select("observation_id", "customer_keys")


def match_accuracy(
    matches: DataFrame, reviews: DataFrame, group_col: str, confidence_col: str
) -> DataFrame:
    """Compute the rate of reviewer agreement with the matched ``customer_key`` per ``group_col``.

    A review agrees with a key if it lists that key, and with a null key if it lists no customers.
    A group is ``overconfident`` if the mean of ``confidence_col`` exceeds the upper bound of the
    agreement rate's 95% Wilson interval.
    """
    agreement_condition = """IF(customer_key IS NULL, array_size(customer_keys) = 0,
                   array_contains(customer_keys, customer_key))"""
    joined = matches.join(latest_conclusive_reviews(reviews), "observation_id", "left")
    counts = joined.groupBy(group_col).agg(
        *exprs(
            "count(*) AS observations",
            "count(customer_keys) AS reviewed",
            f"count_if({agreement_condition}) AS agreed",
            f"round(avg({confidence_col}), 6) AS claimed",
        )
    )
    low, high = wilson_interval("agreed", "reviewed")
    return counts.selectExpr(
        "*",
        "try_divide(agreed, reviewed) AS agreement",
        f"{low} AS agreement_low",
        f"{high} AS agreement_high",
        f"(claimed > round({high}, 6)) IS TRUE AS overconfident",
    )


def identity_rule_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each exact-match rule's configured confidence with its reviewer agreement rate.

    The ``unmatched`` row shows how many unmatched observations are true negatives. Reviews mostly
    cover difficult cases, so the rates are biased low.
    """
    lake = Lake(spark, input_dir)
    matches = match_known_customers(
        lake.table("identity_observations"), lake.table("known_customers")
    )
    return match_accuracy(
        matches, lake.table("identity_reviews"), "match_rule", "confidence"
    )


def identity_link_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute reviewer agreement with the top probabilistic match candidate for each action."""
    matches = identity_probabilistic_match(spark, input_dir)
    reviews = Lake(spark, input_dir).table("identity_reviews")
    return match_accuracy(matches, reviews, "action", "match_probability")

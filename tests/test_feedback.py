"""Test identity matches and fraud signals against manual reviews. All test data is synthetic."""

import random
from itertools import product

import pytest

from lendlake import jobs
from lendlake.plans.models.fraud_outcomes import signal_performance
from tests.support import rows as r
from tests.support.compare import as_rows, by


def review(review_id, observation_id, customer_keys, reviewed_at="2025-07-01"):
    return {
        "review_id": review_id,
        "observation_id": observation_id,
        "reviewed_at": r.at(reviewed_at),
        "customer_keys": customer_keys,
    }


def finding(finding_id, decision_id, outcome, recorded_at="2025-07-01", channel=None):
    return {
        "finding_id": finding_id,
        "decision_id": decision_id,
        "recorded_at": r.at(recorded_at),
        "outcome": outcome,
        "channel": channel,
    }


def test_rule_accuracy_uses_latest_conclusive_review(lake):
    reviews = [
        review(1, 1, ["other"]),
        review(2, 1, ["other", "ann"]),
        review(3, 1, None, "2025-08-01"),
        review(5, 2, ["ann"]),
        review(4, 2, [], "2025-08-01"),
        review(6, 4, []),
        review(7, 5, ["ann"]),
        review(8, 99, ["ann"]),
    ]
    r.write_tables(
        lake.input_dir,
        known_customers=[r.customer("ann", emirates_id="one")],
        identity_observations=[
            r.observation(n, emirates_id="one" if n < 4 else "two") for n in range(1, 6)
        ],
        identity_reviews=reviews,
    )
    report_df = jobs.identity_rule_accuracy(lake.spark, lake.input_dir)
    columns = "match_rule", "observations", "reviewed", "agreed", "overconfident"
    assert sorted(map(tuple, report_df.select(*columns).collect())) == [
        ("emirates_id_exact", 3, 2, 1, True),
        ("unmatched", 2, 2, 1, False),
    ]


def test_reviewer_agreement_is_higher_for_links_than_rejected_candidates(
    spark, sample_data
):
    actions = by(
        "action", as_rows(jobs.identity_link_accuracy(spark, sample_data / "sf0.1"))
    )
    assert actions["link"]["agreement"] > 0.8
    assert actions["link"]["agreement_low"] > actions["no_link"]["agreement_high"]


def test_fraud_case_outcome_uses_latest_conclusive_finding(lake):
    findings = [
        finding(9, "lent", "open", "2025-06-26", "merchant"),
        finding(1, "lent", "cleared"),
        finding(2, "lent", "confirmed", channel="collections"),
        finding(3, "lent", "open", "2025-08-01"),
        finding(4, "unknown", "open"),
    ]
    approved_decision = r.decision("lent", amount=250, decision_status="approved")
    r.write_tables(
        lake.input_dir, decisions=[approved_decision], fraud_findings=findings
    )
    cases_df = jobs.fraud_case_outcomes(lake.spark, lake.input_dir)
    columns = "decision_id", "channel", "outcome", "overturned", "fraud_amount"
    assert sorted(map(tuple, cases_df.select(*columns).collect())) == [
        ("lent", "merchant", "confirmed", True, 250),
        ("unknown", None, "open", False, None),
    ]


def test_signal_metrics_match_brute_force_calculation(spark):
    rng = random.Random(0)
    positives, negatives = (
        [float(rng.randint(low, 12)) for _ in range(150)] for low in (4, 0)
    )
    rows = [("a", score, score > 9, True) for score in positives]
    rows += [("a", score, score > 9, False) for score in negatives]
    rows += [("a", None, True, True), ("one_sided", 1.0, None, False)]
    schema = "signal string, score double, alarm boolean, fraud boolean"
    results = by(
        "signal", as_rows(signal_performance(spark.createDataFrame(rows, schema)))
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )
    true_pos, false_pos = (
        sum(score > 9 for score in scores) for scores in (positives, negatives)
    )
    metrics = "auc", "precision", "recall"
    assert [results["a"][name] for name in metrics] == pytest.approx(
        [u_statistic / 150**2, true_pos / (true_pos + false_pos), true_pos / 150]
    )
    assert [results["one_sided"][name] for name in metrics] == [None] * 3


def test_both_fraud_signals_are_evaluated_on_closed_cases(spark, dirty_dir, expected):
    signals = by("signal", as_rows(jobs.fraud_signal_performance(spark, dirty_dir)))
    labels = [
        row["outcome"]
        for row in expected.rows("fraud_case_outcomes")
        if row["product_type"]
    ]
    assert signals.keys() == {"provider_score", "outlier_score"}
    for outcome in ("confirmed", "cleared"):
        assert 0 < signals["provider_score"][outcome] <= labels.count(outcome)
        assert signals["outlier_score"][outcome] == labels.count(outcome)

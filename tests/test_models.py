"""Evaluate trained models on held-out data. All personal data is synthetic."""

import json
import random
from collections import Counter
from datetime import timedelta
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake import jobs
from lendlake.plans.models.default_risk import MODELS
from lendlake.plans.models.volume_forecast import forecast_counts
from lendlake.sources.lake import Lake
from tests.support import rows as r
from tests.support.compare import by


def auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels, bool)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def inputs(bureau_score, fraud_score=200):
    return json.dumps(
        {"aecb": {"bureau_score": bureau_score}, "fraud": {"score": fraud_score}}
    )


def test_default_risk_model_is_calibrated_and_outperforms_bureau_score_on_holdout(
    spark, sample_data, tmp_path
):
    folder = sample_data / "sf0.1"
    scored = jobs.default_probability_model(spark, folder, tmp_path).collect()
    train, test = (
        [row for row in scored if row.split == split] for split in ("train", "test")
    )
    assert mean(row.probability for row in train) == pytest.approx(
        mean(row.label for row in train), abs=0.002
    )

    snapshots = pq.read_table(folder / "decision_snapshots.parquet").sort_by(
        [("snapshot_ts", "descending")]
    )
    first_inputs = {
        row["decision_id"]: json.loads(row["inputs"]) for row in snapshots.to_pylist()
    }
    accounts = by(
        "account_id", pq.read_table(folder / "credit_accounts.parquet").to_pylist()
    )

    def get_bureau_score(row):
        payload = first_inputs[accounts[row.account_id]["decision_id"]]
        score = isinstance(payload, dict) and (payload.get("aecb") or {}).get(
            "bureau_score"
        )
        return score if score and 300 <= score <= 900 else 650

    labels = [row.label for row in test]
    model_auc = auc([row.probability for row in test], labels)
    assert model_auc > auc([-get_bureau_score(row) for row in test], labels)
    assert Lake(spark, folder, tmp_path).stored(
        MODELS
    ).read().first().test_auc == pytest.approx(model_auc, abs=0.005)


def test_default_risk_model_handles_zero_defaults_and_trains_once_per_version(
    lake, run, stored
):
    r.write_tables(
        lake.input_dir,
        credit_accounts=[
            r.account(account_id, decision_id=account_id) for account_id in "ab"
        ],
        decision_snapshots=[
            r.snapshot("a", "a", inputs=inputs(400)),
            r.snapshot("b", "b", inputs="["),
        ],
    )
    assert [
        row["probability"]
        for row in run(jobs.default_probability_model, model_version="1")
    ] == pytest.approx([1 / 6] * 2)
    r.write_tables(lake.input_dir, exposures=[r.exposure("a", days_past_due=90)])
    assert (
        len(
            {
                row["probability"]
                for row in run(jobs.default_probability_model, model_version="1")
            }
        )
        == 1
    )
    retrained = by("account_id", run(jobs.default_probability_model, model_version="2"))
    assert retrained["a"]["probability"] > retrained["b"]["probability"]

    held_out = r.account(
        "later", opened="2025-06-01", decision_id="b", status="written_off"
    )
    r.write_tables(lake.input_dir, credit_accounts=[held_out])
    assert (
        by("account_id", run(jobs.default_probability_model, model_version="3"))["b"]
        == retrained["b"]
    )
    assert by("model_version", stored(MODELS)).keys() == {"1", "2", "3"}


def test_forecast_outperforms_weekday_average_baseline_on_holdout(spark, sample_data):
    decisions = pq.read_table(sample_data / "sf0.1" / "decisions.parquet").to_pylist()
    counts = Counter(
        (row["product_type"], row["requested_at"].date()) for row in decisions
    )
    forecasts = jobs.decision_volume_forecast(spark, sample_data / "sf0.1").collect()
    assert all(
        0 <= row.lower_bound <= row.forecast <= row.upper_bound for row in forecasts
    )
    assert all(row.actual == counts[row.product_type, row.day] for row in forecasts)

    def predict_baseline(row):
        prior_days = (row.day - timedelta(weeks=n) for n in range(1, 6))
        return mean(
            [
                counts[row.product_type, day]
                for day in prior_days
                if day <= r.day("2025-06-15")
            ][:4]
        )

    assert mean(abs(row.forecast - row.actual) for row in forecasts) < mean(
        abs(predict_baseline(row) - row.actual) for row in forecasts
    )
    assert mean(row.unusual for row in forecasts) <= 0.15


@pytest.mark.parametrize("level", [30, 3000])
def test_forecast_interval_coverage_is_near_95_percent_despite_spikes(level):
    rng = np.random.default_rng(3)
    days = np.arange(121)
    in_interval = []
    for _ in range(100):
        counts = rng.poisson(
            level * (1 + days / 250) * np.array([1.2, 1, 1, 1, 1, 1.1, 0.5])[days % 7]
        )
        counts[[45, 76]] *= 3
        counts[100] //= 4
        forecast, stddev = forecast_counts(counts[:107], 14)
        in_interval.append(np.abs(counts[107:] - forecast) <= 1.96 * stddev)
    assert 0.92 <= np.mean(in_interval) <= 0.98


@pytest.mark.parametrize(
    "growth", [np.exp(np.arange(121) / 290), 1 + 0.1 * (np.arange(121) > 85)]
)
def test_forecast_tracks_high_volume_series_with_nonlinear_trend(growth):
    counts = np.random.default_rng(4).poisson(30_000 * growth)
    forecast, stddev = forecast_counts(counts[:107], 14)
    assert np.mean(np.abs(counts[107:] - forecast) <= 1.96 * stddev) >= 0.85


def test_forecast_skips_product_type_without_training_data(lake):
    decisions = [
        r.decision("a", "2025-03-01"),
        r.decision("b", "2025-06-16", product_type="new"),
    ]
    r.write_tables(lake.input_dir, decisions=decisions)
    forecasts = jobs.decision_volume_forecast(lake.spark, lake.input_dir).collect()
    assert [row.product_type for row in forecasts] == ["bnpl"] * 14


def test_applicant_deviating_from_score_correlation_is_flagged_as_outlier(lake, run):
    def write_applications(prefix, requested_at, bureau_scores, fraud_scores):
        r.write_tables(
            lake.input_dir,
            decisions=[
                r.decision(f"{prefix}{n}", requested_at)
                for n in range(len(bureau_scores))
            ],
            decision_snapshots=[
                r.snapshot(f"{prefix}{n}", f"{prefix}{n}", inputs=inputs(*scores))
                for n, scores in enumerate(
                    zip(bureau_scores, fraud_scores, strict=True)
                )
            ],
        )

    quality = np.random.default_rng(1).normal(size=1000)
    write_applications(
        "past", "2025-06-01 10:00", 650 + 100 * quality, 400 - 150 * quality
    )
    write_applications("today", "2025-06-02 10:00", [800, 800], [175, 625])
    scores = by("decision_id", run(jobs.decision_outlier_scores))
    assert [scores[key]["is_outlier"] for key in ("today0", "today1")] == [False, True]
    assert [scores[key]["earlier_approvals"] for key in ("past0", "today0")] == [
        0,
        1000,
    ]

    write_applications("later", "2025-06-02 11:00", [800] * 500, [625] * 500)
    assert (
        by("decision_id", run(jobs.decision_outlier_scores))["today1"]
        == scores["today1"]
    )


def test_probabilistic_matching_links_records_with_typos_but_not_twins_or_unrelated_people(
    lake,
):
    rng = random.Random(2)

    def make_person(index):
        return {
            "full_name": f"given{rng.randrange(60)} family{rng.randrange(200)}",
            "dob": r.day("1960-01-01") + timedelta(days=rng.randrange(15_000)),
            "phone": f"+999{index:09}",
            "email": f"person{index}@mail.example",
        }

    people = [make_person(index) for index in range(900)]
    customers = [
        r.customer(
            str(n),
            full_name_norm=p["full_name"],
            dob=p["dob"],
            phone_e164=p["phone"],
            email_norm=p["email"],
        )
        for n, p in enumerate(people[:800])
    ]
    for mistyped in people[600:800]:
        mistyped["full_name"] = rng.choice(["x{}", "{}x"]).format(mistyped["full_name"])
        mistyped[rng.choice(["phone", "email"])] = "1"
    for person in people[:20]:
        given_name, family_name = person["full_name"].split()
        twin = person | {"full_name": f"sibling {family_name}", "email": None}
        people += [twin, {"full_name": f"{given_name} stranger", "dob": person["dob"]}]
    observations = [r.observation(n, **p) for n, p in enumerate(people)]
    r.write_tables(
        lake.input_dir, known_customers=customers, identity_observations=observations
    )

    matches = jobs.identity_probabilistic_match(lake.spark, lake.input_dir).collect()
    assert min(row.observation_id for row in matches) == 600
    assert all(0 <= row.match_probability <= 1 for row in matches)
    assert {
        row.observation_id: row.customer_key for row in matches if row.action == "link"
    } == {n: str(n) for n in range(600, 800)}

import json
from datetime import datetime
from decimal import Decimal

import pytest

from lendlake import jobs
from lendlake.plans.decisions.caps import GRANTED_USAGE
from lendlake.plans.decisions.evidence import SNAPSHOTS
from lendlake.plans.decisions.policy import CAP_USAGE, POLICIES
from lendlake.plans.decisions.replay import ARTIFACT_CHECKS
from lendlake.plans.decisions.snapshots import ARTIFACTS, REASSESSMENTS
from tests.support import rows as r
from tests.support.brute_force import sha256
from tests.support.compare import by, select_columns


@pytest.fixture
def screened_customer(lake):
    customer = r.customer(
        "c1", emirates_id="p1", full_name_norm="test person", dob=r.day("1990-01-01")
    )
    r.write_tables(
        lake.input_dir,
        known_customers=[customer],
        bronze_objects=[r.screening("e1", when="2025-06-01")],
    )


@pytest.mark.usefixtures("screened_customer")
def test_cap_usage_excludes_rejected_requests_and_is_idempotent(lake, run, stored):
    requests = [
        r.decision_without_bureau(
            f"d{n}", f"2025-06-25 10:0{n}", amount, customer_key="c1"
        )
        for n, amount in enumerate([3, 4, 5, 1])
    ]
    r.write_tables(
        lake.input_dir, decisions=requests, reference_entries=[r.cap("tiny", 9, 8, 8)]
    )
    for _ in range(2):
        policies = by("decision_id", run(jobs.decision_policy_derive))
        run(jobs.degraded_cap_usage_daily)
    assert [policies[f"d{n}"]["allowed"] for n in range(4)] == [True, True, False, True]
    assert [row["daily_exposure_cap_aed"] for row in stored(POLICIES)] == [8] * 4
    assert select_columns(stored(CAP_USAGE), "count_used", "exposure_used_aed") == [
        {"count_used": 3, "exposure_used_aed": 8}
    ]
    assert select_columns(stored(GRANTED_USAGE), "count_used", "standing") == [
        {"count_used": 4, "standing": "breached"}
    ]


@pytest.mark.usefixtures("screened_customer")
def test_missing_required_fraud_score_triggers_review_and_releases_cap(
    lake, run, stored
):
    request = r.decision_without_bureau("d1", "2025-06-25", 3, customer_key="c1")
    r.write_tables(
        lake.input_dir, decisions=[request], reference_entries=[r.cap("tiny", 9, 8, 8)]
    )
    for require_fraud, policy, count_used in (
        (False, "degraded_no_bureau", 1),
        (True, "manual_review", 0),
    ):
        (result,) = run(jobs.decision_policy_derive, require_fraud=require_fraud)
        assert (result["policy_code"], stored(CAP_USAGE)[0]["count_used"]) == (
            policy,
            count_used,
        )


def test_new_snapshots_contain_latest_inputs_and_pass_replay(
    spark, dirty_dir, expected, tmp_path
):
    snapshots = by(
        "decision_id", jobs.decision_snapshot_write(spark, dirty_dir, tmp_path)
    )
    latest_inputs = by("decision_id", expected.rows("decision_inputs_latest"))
    scores = by("decision_id", expected.rows("fraud_score_ingest"))
    objects = by("object_id", expected.rows("bronze_objects"))
    assert snapshots.keys() == latest_inputs.keys() - {
        row["decision_id"] for row in expected.rows("decision_snapshots")
    }

    for decision_id, row in snapshots.items():
        payload, expected_inputs = (
            json.loads(row["payload"]),
            latest_inputs[decision_id],
        )
        assert row["sha256_hex"] == sha256(row["payload"])
        assert row["payload"] == json.dumps(
            payload, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        inputs = {source: values or {} for source, values in payload["inputs"].items()}
        assert row["input_sources"] == [
            source for source, values in inputs.items() if values
        ]
        assert bool(inputs["fraud"]) == (decision_id in scores)
        assert inputs["fraud"].get("score") == expected_inputs["fraud_score"]
        assert (
            inputs["aecb"].get("bureau_batch_id") == expected_inputs["bureau_batch_id"]
        )
        assert inputs["aml"].get("aml_event_id") == expected_inputs["aml_event_id"]
        assert (
            inputs["internal_profile"].get("internal_uuid")
            == expected_inputs["internal_uuid"]
        )
        if expected_inputs["report_ts"]:
            assert (
                datetime.fromisoformat(inputs["aecb"]["report_ts"])
                == expected_inputs["report_ts"]
            )
        artifact_sources = sorted(
            objects[object_id]["source"] for object_id in row["artifact_object_ids"]
        )
        assert (
            artifact_sources
            == " ".join(row["input_sources"])
            .replace("fraud", "fraud_req fraud_res")
            .split()
        )

    replay_results = by(
        "snapshot_id", jobs.snapshot_replay_verify(spark, dirty_dir, tmp_path)
    )
    assert all(
        replay_results[row["snapshot_id"]]["hash_matches"] for row in snapshots.values()
    )
    violating_ids = {
        row.snapshot_id
        for row in jobs.snapshot_contract_violations(
            spark, dirty_dir, tmp_path
        ).collect()
    }
    assert not violating_ids & {row["snapshot_id"] for row in snapshots.values()}


@pytest.mark.usefixtures("screened_customer")
def test_snapshot_write_and_reassessment_recover_from_crashes(
    lake, run, stored, crash_before
):
    r.write_tables(
        lake.input_dir,
        decisions=[r.decision_without_bureau("d1", "2025-06-20", 5, customer_key="c1")],
    )
    with crash_before(ARTIFACTS):
        run(jobs.decision_snapshot_write)
    r.write_tables(
        lake.input_dir, bronze_objects=[r.bureau_file("B1", r.subject("p1"))]
    )
    (original,) = run(jobs.decision_snapshot_write)
    assert (
        original["input_sources"]
        == [row["source"] for row in stored(ARTIFACTS)]
        == ["aml"]
    )

    with crash_before(REASSESSMENTS):
        run(jobs.bureau_arrival_reassessment)
    assert select_columns(
        run(jobs.bureau_arrival_reassessment), "outcome", "supersedes_snapshot_id"
    ) == [{"outcome": "escalated", "supersedes_snapshot_id": original["snapshot_id"]}]
    snapshots = by("supersedes_snapshot_id", stored(SNAPSHOTS))
    assert snapshots[None]["payload"] == original["payload"]
    assert snapshots[original["snapshot_id"]]["input_sources"] == ["aecb", "aml"]
    assert run(jobs.snapshot_replay_verify, decision_id="other") == []
    replay_results = run(jobs.snapshot_replay_verify, decision_id="d1")
    assert [row["verified"] for row in replay_results] == [True, True]
    assert [
        row["expected_hash"] == row["actual_hash"] for row in stored(ARTIFACT_CHECKS)
    ] == [True] * 3


@pytest.mark.parametrize("share", [Decimal("0.01"), Decimal("0.9")])
def test_replay_sample_has_expected_size_and_results(spark, dirty_dir, expected, share):
    replay_results = by("snapshot_id", expected.rows("snapshot_replay_verify"))
    population = {
        row["snapshot_id"]
        for row in expected.rows("decision_snapshots")
        if r.at("2025-06-29 18:00") <= row["snapshot_ts"] <= r.at("2025-06-30 18:00")
    }
    (sample,) = jobs.snapshot_replay_sample(spark, dirty_dir, share=share).collect()
    assert sample.population == len(population)
    assert (
        sample.sampled
        == len(sample.sampled_ids)
        == max(1, int(len(population) * share))
    )
    assert sample.sampled_ids == sorted(population.intersection(sample.sampled_ids))
    failed_ids = [
        snapshot_id
        for snapshot_id in sample.sampled_ids
        if not replay_results[snapshot_id]["verified"]
    ]
    assert (sample.mismatches, sample.mismatch_ids, sample.passed) == (
        len(failed_ids),
        failed_ids[:20],
        not failed_ids,
    )


@pytest.fixture
def screened_requests(lake):
    """Write two days of no-bureau requests capped at one a day; the first is a sanctions match."""
    cases = {
        "matched": ("match", 1, "25 08"),
        "risky": ("clear", 601, "26 08"),
        "fine": ("clear", 600, "25 09"),
    }
    objects = []
    for name, (status, score, _) in cases.items():
        objects += [r.screening(name, name, when="2025-06-01", status=status)]
        objects += [
            r.screening(f"{name}-later", name, when="2025-06-29", status="error")
        ]
        objects += [
            r.fraud_request(name),
            r.fraud_response(name, body={"score": score}),
        ]
    r.write_tables(
        lake.input_dir,
        bronze_objects=objects,
        known_customers=[
            r.customer(n, full_name_norm=n, dob=r.day("1990-01-01")) for n in cases
        ],
        decisions=[
            r.decision_without_bureau(n, f"2025-06-{c[2]}", 10, customer_key=n)
            for n, c in cases.items()
        ],
        reference_entries=[r.cap("tiny", 1, 100, 100)],
    )


@pytest.mark.usefixtures("screened_requests")
def test_ineligible_requests_do_not_count_toward_cap(run):
    assert sorted(
        tuple(row.values()) for row in run(jobs.degraded_eligibility_check)
    ) == [
        ("fine", "clear", 600, True, "within_degraded_caps", True, False),
        ("matched", "match", 1, False, "aml_not_clear", False, True),
        ("risky", "clear", 601, False, "fraud_outside_threshold", False, True),
    ]


@pytest.mark.usefixtures("screened_requests")
def test_deriving_policies_for_date_range_preserves_other_dates(run, stored):
    assert len(run(jobs.decision_policy_derive, until=r.day("2025-06-25"))) == 2
    assert len(run(jobs.decision_policy_derive, since=r.day("2025-06-26"))) == 1
    assert len(stored(POLICIES)) == 3
    assert [row["count_used"] for row in stored(CAP_USAGE)] == [1, 1]

import json
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest

from lendlake import jobs
from lendlake.plans.monitoring.suite import Detector, load_detectors
from lendlake.plans.quality.alerts import ALERTS
from lendlake.plans.quality.markers import MARKERS
from lendlake.plans.reconciliation.parity import COPIED_COLUMNS
from lendlake.plans.schemas.registry import OBSERVED_VERSIONS, SCHEMA_REGISTRY
from lendlake.plans.schemas.validation import (
    VALIDATION_TOTALS,
    VIOLATION_LOG,
    ContractViolation,
)
from lendlake.sources.findings import ANOMALY_LOG, RECONCILIATION_LOG
from tests.support import rows as r
from tests.support.compare import by, select_columns


def is_approx_percentile(actual, values, quantile):
    """Return whether a value is within 0.1% rank error of the exact percentile."""
    sorted_values, n = sorted(values), len(values)
    if not n:
        return actual is None
    low = floor((quantile - 0.001) * n)
    high = ceil((quantile + 0.001) * n) + 1
    return sorted_values[max(low, 1) - 1] <= actual <= sorted_values[min(high, n) - 1]


def test_load_detectors_parses_config_and_rejects_unknown_methods(tmp_path):
    path = tmp_path / "detectors.json"
    config = {
        "detector_id": "d",
        "method": "mad",
        "metric_sql": "x",
    }
    path.write_text(json.dumps({"anomalies": [config | {"threshold_k": 4}]}))
    assert load_detectors(path) == [
        Detector("d", "mad", "x", baseline_window=28, threshold=4)
    ]
    path.write_text(json.dumps({"anomalies": [config | {"method": "hunch"}]}))
    with pytest.raises(ValueError, match="unknown method"):
        load_detectors(path)


def test_each_detector_uses_its_own_window_and_every_score_is_logged(lake, run, stored):
    spike = "SELECT date_add('2025-01-01', int(id)), IF(id = 6, 14, 9 + id % 2 * 2) FROM range(7)"
    detectors = [
        Detector("warns", "z_score", spike, baseline_window=4),
        Detector("pages", "z_score", spike, baseline_window=6, threshold=2),
        Detector(
            "muted", "z_score", spike, baseline_window=4, severity_at_threshold="info"
        ),
        Detector("cold", "mad", spike, baseline_window=7),
        Detector("no_data", "mad", f"{spike} WHERE false"),
    ]
    scores = by(
        "detector_id", run(jobs.anomaly_suite, detectors=detectors, run_id="nightly")
    )
    assert {
        name: (row["score"], row["severity"], row["cold_start"])
        for name, row in scores.items()
    } == {
        "warns": (4.0, "warn", False),
        "pages": (4.0, "page", False),
        "muted": (4.0, "info", False),
        "cold": (None, "info", True),
    }
    assert [row["run_id"] for row in stored(ANOMALY_LOG)] == ["nightly"] * 4
    assert not lake.stored(MARKERS).exists()
    assert select_columns(run(jobs.dq_scorecard_daily), "anomaly_count") == [
        {"anomaly_count": 2}
    ]


def test_drift_and_stale_sources_are_logged_as_anomalies(lake, run, stored):
    r.write_tables(
        lake.input_dir,
        bronze_objects=[
            r.webhook({"id": "e1", "status": "odd"}),
            r.webhook({"id": "e2", "status": "clear"}),
        ],
        ingestion_runs=[r.ingestion_run("aml", "2025-06-01")],
    )
    for job in (jobs.enum_drift, jobs.schema_drift_keys, jobs.source_freshness):
        run(job)
    assert sorted(
        (row["method"], row["detector_id"], row["severity"])
        for row in stored(ANOMALY_LOG)
    ) == [
        ("enum_drift", "aml_status", "warn"),
        ("freshness", "aml", "warn"),
        ("schema_drift", "aml.id", "warn"),
        ("schema_drift", "aml.status", "warn"),
    ]


def test_validation_logs_violations_and_totals_and_registry_updates_are_idempotent(
    lake, run, stored
):
    schema = json.dumps({"required": ["phone", "context", "decision_id"]})
    r.write_tables(
        lake.input_dir,
        bronze_objects=[r.fraud_request("d1"), r.fraud_request("d2", body="3")],
        reference_entries=[
            r.reference_entry(
                "feed_schema",
                source="fraud_request",
                version="1.0",
                status="active",
                json_schema=schema,
            )
        ],
    )
    with pytest.raises(ContractViolation, match="lacks the required property"):
        run(jobs.payload_contract_violations, strict=True)
    assert (
        by("property", stored(VIOLATION_LOG))["context"]["message"]
        == "lacks the required property context"
    )
    assert select_columns(stored(VALIDATION_TOTALS), "checked", "failing") == [
        {"checked": 2, "failing": 1}
    ]
    for job in (jobs.schema_versions_observed, jobs.schema_version_retirement) * 2:
        run(job)
    assert select_columns(stored(OBSERVED_VERSIONS), "objects") == [{"objects": 2}]
    assert (
        len(stored(SCHEMA_REGISTRY))
        == lake.spark.table("current_feed_schemas").count()
        == 1
    )


def test_failed_reconciliation_is_logged_counted_and_alerted(lake, run, stored):
    r.write_tables(lake.input_dir, bronze_objects=[r.screening("e1", "Private Name")])
    assert {row["hold_publication"] for row in run(jobs.reconcile_cross_store)} == {
        True
    }
    log, (alert,) = stored(RECONCILIATION_LOG), stored(ALERTS)
    assert {row["check_name"]: row["tolerance"] for row in log} == {
        "bronze_audit": 0,
        "bronze_silver": 0.01,
    }
    assert {row["run_id"] for row in log} == {alert["dq_run_id"]}
    assert "Private Name" not in str(log)
    assert [row["reconciliation_failed"] for row in run(jobs.dq_scorecard_daily)] == [2]


def test_daily_checksums_match_iff_rows_are_identical(spark, dirty_dir, expected):
    counts_by_day = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate(("decisions", "warehouse_decisions")):
        for row in expected.rows(table):
            counts_by_day[row["requested_at"].date()][side][
                tuple(map(row.get, COPIED_COLUMNS))
            ] += 1
    actual = {
        row.day: row.passed
        for row in jobs.warehouse_checksum_parity(spark, dirty_dir).collect()
    }
    assert actual == {
        day: source == target for day, (source, target) in counts_by_day.items()
    }
    assert set(actual.values()) == {True, False}


def test_fraud_percentiles_are_within_rank_error(spark, dirty_dir, expected):
    groups = defaultdict(list)
    for call in expected.rows("fraud_score_ingest"):
        groups[
            call["provider_request_ts"].date(), call["provider_name"] or "unknown"
        ].append(call)
    actual = jobs.fraud_daily_percentiles(spark, dirty_dir).collect()
    assert {(row.day, row.provider_name): row.calls for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        calls = groups[row.day, row.provider_name]
        latencies = [
            (c["provider_response_ts"] - c["provider_request_ts"])
            / timedelta(milliseconds=1)
            for c in calls
        ]
        assert all(
            is_approx_percentile(row[f"latency_p{p}"], latencies, p / 100)
            for p in (50, 95, 99)
        )
        assert is_approx_percentile(
            row.score_p99, [c["score"] for c in calls if c["score"] is not None], 0.99
        )


def test_snapshot_sizes_are_exact_and_p99_is_within_rank_error(
    spark, dirty_dir, expected
):
    sizes_by_day = defaultdict(list)
    for row in expected.rows("decision_snapshots"):
        text = row["identity_summary"] + row["inputs"] + row["dq_summary"]
        sizes_by_day[row["snapshot_ts"].date()].append(len(text.encode()))
    actual = by("day", jobs.snapshot_size_p99(spark, dirty_dir))
    assert actual.keys() == sizes_by_day.keys()
    for day, sizes in sizes_by_day.items():
        row = actual[day]
        oversized = sum(size > 65_536 for size in sizes)
        assert (row["snapshots"], row["max_bytes"], row["oversized"]) == (
            len(sizes),
            max(sizes),
            oversized,
        )
        assert is_approx_percentile(row["p99_bytes"], sizes, 0.99)
        assert row["warn"] == (row["p99_bytes"] > 65_536)


def test_resends_without_timestamps_do_not_count_as_on_time(lake):
    untimed = [
        r.screening("untimed", when=f"2025-06-25 10:0{minute}") for minute in range(5)
    ]
    late = r.screening("slow", screening_ts="2025-06-25T09:58:00Z")
    r.write_tables(lake.input_dir, bronze_objects=[*untimed, late])
    (sla,) = jobs.aml_delivery_sla(lake.spark, lake.input_dir).collect()
    assert (sla.results, sla.untimed, sla.resends, sla.late, sla.on_target) == (
        1,
        1,
        4,
        1,
        False,
    )


def test_fraud_score_p99_spike_has_page_severity(lake, run, stored):
    daily_scores = [[500 + day % 3] for day in range(28)] + [[100] * 98 + [900, 990]]
    objects = []
    for day, scores in enumerate(daily_scores, 1):
        for index, score in enumerate(scores):
            call = (f"{day}-{index}", f"2025-06-{day:02} 10:00")
            objects += [
                r.fraud_request(*call),
                r.fraud_response(*call, {"score": score}),
            ]
    r.write_tables(lake.input_dir, bronze_objects=objects)
    *baseline_rows, latest = sorted(
        run(jobs.fraud_p99_anomalies), key=lambda row: row["day"]
    )
    assert {(row["anomaly_score"], row["severity"]) for row in baseline_rows} == {
        (None, "info")
    }
    assert tuple(latest.values())[1:] == (100, 900, 501, 1, 269.121813, "page")
    assert len(stored(ANOMALY_LOG)) == 29


def test_schema_dry_run_reports_failing_paths_and_rejects_unsupported_schemas(
    lake, run, stored
):
    properties = {
        "a": {"oneOf": [{"type": "number"}, {"exclusiveMinimum": 0}]},
        "b": {"allOf": [{"minItems": 3}, {"uniqueItems": True}]},
        "c": {
            "if": {"type": "string"},
            "then": {"maxLength": 1},
            "else": {"minProperties": 1},
        },
    }
    bodies = [
        {"a": 0, "c": "🙂"},
        {"a": 1, "b": [1, 1.0], "c": "xy"},
        {"c": {}},
        "made-up junk",
    ]
    objects = [
        r.fraud_response("d", body=body, object_id=n)
        for n, body in enumerate(bodies, 1)
    ]
    r.write_tables(lake.input_dir, bronze_objects=objects)
    violations = run(
        jobs.schema_change_dry_run, schema=json.dumps({"properties": properties})
    )
    assert sorted((row["object_id"], row["schema_path"]) for row in violations) == [
        (2, "/properties/a/oneOf"),
        (2, "/properties/b/allOf/0/minItems"),
        (2, "/properties/b/allOf/1/uniqueItems"),
        (2, "/properties/c/then/maxLength"),
        (3, "/properties/c/else/minProperties"),
    ]
    assert [tuple(row.values())[-3:] for row in stored(VALIDATION_TOTALS)] == [
        (3, 2, 0)
    ]
    for schema in ('{"items": {"maxLenght": 1}}', '{"$ref": "#"}', "{"):
        with pytest.raises(ValueError, match="cannot be checked"):
            run(jobs.schema_change_dry_run, schema=schema)


def test_drift_warns_on_riskier_approvals_and_pages_on_correlated_increase(
    lake, run, stored
):
    normal = [("approved", 100), ("declined", 900)]
    swapped = [("declined", 100), ("approved", 900)]
    daily_requests = [
        normal,
        normal,
        normal,
        swapped,
        [("approved", 1000), ("approved", 1001)],
    ]
    decisions, snapshots = [], []
    for day, requests in enumerate(daily_requests, 1):
        for status, score in requests:
            decision_id = f"{day}-{score}"
            inputs = json.dumps({"fraud": {"score": score}})
            decisions.append(
                r.decision(decision_id, f"2025-06-0{day}", decision_status=status)
            )
            snapshots.append(r.snapshot(decision_id, decision_id, inputs=inputs))
    r.write_tables(lake.input_dir, decisions=decisions, decision_snapshots=snapshots)
    for _ in range(2):
        actual = run(jobs.correlated_drift, baseline_days=2, run_id="once")
    assert sorted(
        (row["day"].day, row["score_shift"], row["severity"]) for row in actual
    ) == [
        (1, None, "info"),
        (2, None, "info"),
        (3, 0, "info"),
        (4, 0, "warn"),
        (5, 500, "page"),
    ]
    assert len(stored(ANOMALY_LOG)) == 5

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from lendlake import jobs
from lendlake.plans.ingest import loading
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.extract import EXPORT_FOLDER, EXPORTED_FILES
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.landing import HASH_LOG, MANIFEST, RAW_OBJECTS
from lendlake.plans.ingest.profiles import HEADER, PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.sources.lake import Lake
from tests.support import rows as r
from tests.support.brute_force import sha256
from tests.support.compare import assert_same_rows, by, select_columns
from tests.support.odd_rows import EDGE_CASE_TEXTS


def list_files_recursively(folder):
    return set(Path(folder).rglob("*"))


def write_drop_folder(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, newline="")
    return str(folder)


def test_bureau_load_resumes_after_crash(lake, run, stored, crash_before):
    corrected = r.bureau_file(
        "B1", r.subject("p1", 700), r.subject(" "), when="2025-06-26"
    )
    truncated = r.bronze_object("aecb", "<AECBReport><Subj")
    r.write_tables(lake.input_dir, bronze_objects=[corrected, truncated])
    with crash_before(BUREAU.ledger):
        run(jobs.bureau_xml_ingest)
    late = r.bureau_file(
        "B1", r.subject("p1", 1), r.subject("p2", 2), when="2025-06-25"
    )
    r.write_tables(lake.input_dir, bronze_objects=[late])

    reports = by("emirates_id", run(jobs.bureau_xml_ingest))
    assert {key: row["bureau_score"] for key, row in reports.items()} == {
        "p1": 700,
        "p2": 2,
    }
    assert sorted(row["error"] for row in stored(BUREAU.errors)) == [
        "malformed_xml",
        "missing_emirates_id",
    ]
    ledger = by("object_id", stored(BUREAU.ledger))
    raw = by("object_id", stored(BUREAU.raw))
    for file, record_count in ((corrected, 1), (truncated, 0), (late, 2)):
        entry = ledger[file["object_id"]]
        assert (entry["sha256_hex"], entry["record_count"]) == (
            sha256(file["body"]),
            record_count,
        )
        assert raw[file["object_id"]]["body"] == file["body"]
    assert sorted(row.status for row in lake.runs.read().collect()) == [
        "FAILED",
        "SUCCEEDED",
    ]


def test_fraud_response_joins_to_request_from_earlier_run(lake, run, stored):
    r.write_tables(
        lake.input_dir, bronze_objects=[r.fraud_request("d1", body={"phone": "+1"})]
    )
    assert run(jobs.fraud_score_ingest) == []
    assert [row["error"] for row in stored(FRAUD.errors)] == ["unanswered_request"]
    assert [row["decision_date"] for row in stored(FRAUD.raw)] == [r.day("2025-06-25")]

    retry = r.fraud_request("d1", "2025-06-25 10:01", {"phone": "+2"})
    r.write_tables(lake.input_dir, bronze_objects=[retry, r.fraud_response("d1")])
    assert select_columns(run(jobs.fraud_score_ingest), "phone_e164", "score") == [
        {"phone_e164": "+1", "score": 120.5}
    ]


def test_screenings_are_processed_oldest_first_and_rerun_is_noop(lake, run, stored):
    details = {"list": "watch", "hits": [{"strength": 0.5}]}
    update = r.screening(
        "e1", "Other Name", when="2025-06-26", status="match", match_details=details
    )
    r.write_tables(
        lake.input_dir, bronze_objects=[update, r.screening("e1", "First Name")]
    )
    assert select_columns(run(jobs.aml_reconcile, max_objects=1), "status") == [
        {"status": "clear"}
    ]
    final_rows = run(jobs.aml_reconcile, max_objects=1)
    assert select_columns(final_rows, "full_name", "status") == [
        {"full_name": "First Name", "status": "match"}
    ]
    assert json.loads(stored(SCREENINGS.table)[0]["match_details"]) == details

    files_before = list_files_recursively(lake.output_dir)
    assert run(jobs.aml_reconcile) == final_rows
    assert list_files_recursively(lake.output_dir) == files_before


def test_bureau_files_are_read_from_a_folder(spark, tmp_path):
    body = r.bureau_file("B1", r.subject("p1", 712, "<Dpd30Plus>0</Dpd30Plus>"))["body"]
    folder = write_drop_folder(
        tmp_path, {"day=1/a.xml": body, "day=2/cut.xml": body[:50], "notes.txt": "x"}
    )
    assert select_columns(
        jobs.bureau_folder_ingest(spark, folder), "bureau_score", "delinquency_flags"
    ) == [{"bureau_score": 712, "delinquency_flags": ["Dpd30Plus=0"]}]


def test_fraud_calls_are_read_from_a_folder(spark, tmp_path):
    files = {
        "req/decision_id=D1/request.json": '{"phone": "+1"}',
        "res/decision_id=D1/response.json": '{"score": 7}',
        "req/decision_id=D2/request.json": "{}",
    }
    scores_df = jobs.fraud_folder_ingest(
        spark, write_drop_folder(tmp_path, files), provider_name="scorer"
    )
    assert select_columns(scores_df, "decision_id", "provider_name", "score") == [
        {"decision_id": "D1", "provider_name": "scorer", "score": 7.0}
    ]


def test_profile_export_is_idempotent_per_date_and_round_trips(lake, run, stored):
    profiles = [
        {
            "internal_uuid": r.make_uuid(n),
            "full_name": name,
            "created_at": r.at("2025-01-01 00:00:00.000007"),
        }
        for n, name in enumerate([*EDGE_CASE_TEXTS, "nul \0 inside", "﻿marked"])
    ]
    r.write_tables(lake.input_dir, source_profiles=profiles)
    run(jobs.profile_extract, snapshot_date=r.day("2025-06-29"))
    exported = run(jobs.profile_extract)
    folder = Path(lake.output_dir) / EXPORT_FOLDER
    assert {row["full_name"] for row in exported} == {
        row["full_name"] or None for row in profiles
    }
    files_before = list_files_recursively(folder)
    assert_same_rows(run(jobs.profile_extract), exported)
    assert list_files_recursively(folder) == files_before

    manifest = stored(EXPORTED_FILES)
    assert sum(file["row_count"] for file in manifest) == 2 * len(profiles)
    for file in manifest:
        content = (
            folder / f"snapshot_date={file['snapshot_date']}" / file["file_name"]
        ).read_bytes()
        assert (file["byte_count"], file["sha256_hex"]) == (
            len(content),
            sha256(content.decode()),
        )
    assert_same_rows(
        select_columns(jobs.profile_folder_load(lake.spark, folder), *HEADER),
        select_columns(exported, *HEADER),
    )


def test_rejected_profiles_are_quarantined_with_reason(lake, run, stored):
    lines = [
        r.profile_line(1),
        r.profile_line(2, dob="soon"),
        r.profile_line(3, internal_uuid="x"),
        ["short"],
    ]
    files = [
        r.profile_file("2025-06-25", *lines),
        r.profile_file("2025-06-25", lines[0], header=["id"]),
    ]
    r.write_tables(lake.input_dir, bronze_objects=files)
    assert len(run(jobs.profile_load)) == 1
    rejects = by("error", stored(PROFILES.errors))
    assert rejects.keys() == {
        "unreadable_dob",
        "invalid_uuid",
        "wrong_field_count",
        "unexpected_header",
    }
    assert rejects["wrong_field_count"]["record"] == "short"


def test_landing_retains_all_versions_and_renumbers_on_late_data(
    lake, run, stored, crash_before
):
    first, late, last = (
        r.bronze_object("aml", body, f"2025-06-2{n}", object_key="same")
        for n, body in enumerate(["é", "", ""])
    )
    r.write_tables(lake.input_dir, bronze_objects=[first, last])
    assert {
        row["version"]: row["change"] for row in run(jobs.bronze_landing_manifest)
    } == {
        1: "first",
        2: "drifted",
    }
    r.write_tables(lake.input_dir, bronze_objects=[late])
    with crash_before(MANIFEST):
        run(jobs.bronze_landing_manifest)

    manifest = by("object_id", run(jobs.bronze_landing_manifest))
    assert [manifest[row["object_id"]]["change"] for row in (first, late, last)] == [
        "first",
        "drifted",
        "same",
    ]
    hashes = {object_id: row["sha256_hex"] for object_id, row in manifest.items()}
    assert {
        key: sha256(row["body"])
        for key, row in by("object_id", stored(RAW_OBJECTS)).items()
    } == hashes
    assert {
        key: row["sha256_hex"] for key, row in by("object_id", stored(HASH_LOG)).items()
    } == hashes


@pytest.fixture
def three_days(lake):
    objects = [
        r.screening("e1", when="2025-06-21 08:00"),
        r.screening("e1", when="2025-06-23 08:00", status="match"),
        r.fraud_request("d1", "2025-06-21 23:59:59.9"),
        r.fraud_response("d1", "2025-06-22 00:00"),
    ]
    r.write_tables(lake.input_dir, bronze_objects=objects)


@pytest.mark.usefixtures("three_days")
def test_backfill_resumes_incomplete_dates_and_preserves_newer_values(
    lake, run, stored, crash_before
):
    run(jobs.silver_backfill, start=r.day("2025-06-23"))
    with crash_before(FRAUD.table):
        run(jobs.silver_backfill)
    report = run(jobs.silver_backfill)

    assert sorted(
        (row["feed"], row["ingest_date"].day, row["rows_parsed"]) for row in report
    ) == [
        ("aml", 21, 1),
        ("aml", 23, 1),
        ("fraud", 21, 0),
        ("fraud", 22, 0),
    ]
    assert select_columns(stored(SCREENINGS.table), "status") == [{"status": "match"}]
    assert FRAUD.conformed(lake).count() == 1
    assert (
        lake.runs.read()
        .filter("status = 'SUCCEEDED' AND trigger_type = 'backfill'")
        .count()
        == 4
    )


@pytest.mark.usefixtures("three_days")
@pytest.mark.parametrize("wrong", ["", "zzz"])
def test_backfill_overwrites_rows_from_older_parser_version(lake, run, stored, wrong):
    parsed_df = SCREENINGS.conformed(lake).drop("full_name", "status")
    lake.stored(SCREENINGS.table).upsert(
        parsed_df.selectExpr("*", f"'{wrong}' full_name", f"'{wrong}' status")
    )
    run(jobs.silver_backfill, parser_version="fixed")
    assert select_columns(stored(SCREENINGS.table), "full_name", "status") == [
        {"full_name": "Test Person", "status": "match"}
    ]


def test_column_pruning_skips_parsing_unselected_feed_columns(lake):
    plan = (
        FRAUD.conformed(lake, "score")._jdf.queryExecution().optimizedPlan().toString()
    )
    assert "$.score" in plan
    assert "$.reason_codes" not in plan


def test_folder_ingest_handles_empty_folder_and_reloads_replaced_file(spark, tmp_path):
    folder = tmp_path / "drop"
    output_dir = tmp_path / "output"
    folder.mkdir()
    assert jobs.bureau_folder_ingest(spark, folder, output_dir).collect() == []
    for score in (1, 22):
        write_drop_folder(
            folder, {"daily.xml": r.bureau_file("B1", r.subject("p1", score))["body"]}
        )
        reports_df = jobs.bureau_folder_ingest(spark, folder, output_dir)
        assert select_columns(reports_df, "bureau_score") == [{"bureau_score": score}]


def test_partially_loaded_table_does_not_affect_downstream_jobs(lake, run):
    person = {"full_name_norm": "test person", "dob": r.day("1990-01-01")}
    r.write_tables(
        lake.input_dir,
        bronze_objects=[
            r.screening("old", when="2025-05-01", status="odd"),
            r.screening("old", "Renamed", when="2025-06-24", status="odd"),
            r.screening("older", "Other", when="2025-04-01", status="odd"),
            r.fraud_request("d", "2025-06-20 23:59:59"),
            r.fraud_response("d", "2025-06-21"),
        ],
        known_customers=[r.customer("c", **person)],
        decisions=[r.decision("d", customer_key="c", product_type="card_alt")],
    )
    run(jobs.silver_backfill)
    assert (
        run(jobs.decision_policy_derive)[0]["reason"] == "bureau_required_for_product"
    )
    assert run(jobs.decision_snapshot_write)[0]["input_sources"] == ["aml", "fraud"]
    assert (
        by("rule_id", run(jobs.dq_validity_rules))["silver_aml_status_in_enum"][
            "metric_value"
        ]
        == 2
    )


def test_load_lag_is_reported_without_affecting_validity_checks(lake, run):
    screenings = [r.screening(event_id, status="odd") for event_id in "abc"]
    r.write_tables(lake.input_dir, bronze_objects=screenings)
    run(jobs.aml_reconcile, max_objects=1)
    results = by("rule_id", run(jobs.dq_timeliness_rules) + run(jobs.dq_validity_rules))
    assert results["silver_aml_reconcile_lag_minutes"]["metric_value"] == 2
    assert results["silver_aml_status_in_enum"]["metric_value"] == 3


def test_empty_files_are_logged_and_declared_encodings_are_ignored(
    lake, stored, tmp_path
):
    folder = tmp_path / "drop é%20"
    folder.mkdir()
    (folder / "no bytes.xml").touch()
    for encoding in ("ISO-8859-1", "UTF-16"):
        body = r.bureau_file(f"é-{encoding}", r.subject(r.make_national_id(1)))["body"]
        declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
        (folder / f"{encoding}.xml").write_text(declaration + body, encoding="utf-8")
    for _ in range(2):
        reports_df = jobs.bureau_folder_ingest(lake.spark, str(folder), lake.output_dir)
    assert by("bureau_batch_id", reports_df).keys() == {"é-ISO-8859-1", "é-UTF-16"}
    assert select_columns(stored(BUREAU.errors), "error") == [
        {"error": "malformed_xml"}
    ]


def test_downstream_reads_skip_unprocessed_scan_when_fully_loaded(
    lake, run, monkeypatch
):
    unprocessed_spy = Mock(wraps=loading.unprocessed)
    monkeypatch.setattr(loading, "unprocessed", unprocessed_spy)

    def count_events_and_scans():
        unprocessed_spy.reset_mock()
        fresh_lake = Lake(lake.spark, lake.input_dir, lake.output_dir)
        return (
            SCREENINGS.conformed(fresh_lake, "aml_event_id").count(),
            unprocessed_spy.call_count,
        )

    r.write_tables(
        lake.input_dir, bronze_objects=[r.screening("e1"), r.screening("e2")]
    )
    run(jobs.aml_reconcile, max_objects=1)
    assert count_events_and_scans() == (2, 1)
    run(jobs.aml_reconcile)
    assert count_events_and_scans() == (2, 0)
    r.write_tables(lake.input_dir, bronze_objects=[r.screening("e3")])
    assert count_events_and_scans() == (3, 1)

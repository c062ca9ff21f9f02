import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake import jobs
from lendlake.plans.warehouse.erasure import ERASED_PROFILES, PSEUDONYMISED_COLUMNS
from lendlake.plans.warehouse.export import (
    STAGING,
    WAREHOUSE,
    ManifestMismatch,
    export_by_month,
    stage_export,
)
from lendlake.plans.warehouse.retention import ARCHIVE, LIVE_DECISIONS, ArchiveMismatch
from lendlake.sources.folders import materialize
from tests.support import rows as r
from tests.support.brute_force import sha256
from tests.support.compare import assert_same_rows, by, select_columns


def test_merge_is_atomic_and_idempotent(lake, run, stored, crash_before):
    warehouse_rows = [
        r.decision("moved", "2025-01-01"),
        r.decision("moved", "2025-02-01"),
        *[r.decision("kept")] * 2,
    ]
    r.write_tables(
        lake.input_dir,
        decisions=[r.decision("moved")],
        warehouse_decisions=warehouse_rows,
    )
    merged = run(jobs.warehouse_export_merge)
    assert sorted(row["origin"] for row in merged) == ["kept", "kept", "staged"]
    with crash_before(WAREHOUSE):
        run(jobs.warehouse_export_merge)
    assert_same_rows(select_columns(stored(WAREHOUSE), *merged[0]), merged)
    assert_same_rows(run(jobs.warehouse_export_merge), merged)
    assert stored(STAGING) == []


def test_incremental_export_rewrites_only_changed_partitions(lake, run, stored):
    def get_files_by_month():
        paths = map(Path, lake.stored(WAREHOUSE).read().inputFiles())
        return {path.parent.name[-2:]: path for path in paths}

    warehouse_rows = [
        r.decision("still", "2025-01-01"),
        r.decision("moved", "2025-02-01"),
    ]
    r.write_tables(lake.input_dir, warehouse_decisions=warehouse_rows)
    run(jobs.warehouse_export_merge)
    files_before = get_files_by_month()
    r.write_tables(lake.input_dir, decisions=[r.decision("moved")])
    merged = run(jobs.warehouse_export_merge, since=r.day("2025-06-25"))
    assert (get_files_by_month().keys(), get_files_by_month()["01"]) == (
        {"01", "06"},
        files_before["01"],
    )
    assert_same_rows(select_columns(stored(WAREHOUSE), *merged[0]), merged)
    assert not list(Path(lake.output_dir, STAGING.name).rglob("*.parquet"))


def test_staging_ignores_files_not_in_manifest_and_rejects_modified_files(
    lake, tmp_path
):
    df = lake.spark.range(5).selectExpr("id", "'2025-06' AS requested_month")
    path = str(tmp_path / "export")
    manifest = materialize(export_by_month(df, path))
    file = min(Path(path).rglob("*.parquet"))
    shutil.copy(file, file.with_name("copy.parquet"))
    file.with_name("junk.parquet").write_text("made-up junk")
    assert stage_export(lake.stored(STAGING), path, df.schema, manifest).count() == 5

    pq.write_table(pq.ParquetFile(file).read().slice(1), file)
    with pytest.raises(ManifestMismatch):
        stage_export(lake.stored(STAGING), path, df.schema, manifest)


@pytest.fixture
def old_and_new(lake):
    decisions = [
        r.decision("old", "2018-05-31 23:59:59", None),
        r.decision("young", "2018-06-01", 7),
    ]
    r.write_tables(lake.input_dir, decisions=decisions)


@pytest.mark.usefixtures("old_and_new")
def test_retention_moves_expired_months_to_archive(lake, run, stored, crash_before):
    with crash_before(ARCHIVE):
        run(jobs.decision_retention_archive)
    assert len(stored(LIVE_DECISIONS)) == 2
    first_run = by("month", run(jobs.decision_retention_archive))
    assert [tuple(first_run[month].values())[1:6] for month in sorted(first_run)] == [
        ("archive", 1, 0, 1, 0),
        ("keep", 1, 7, 0, 1),
    ]
    assert first_run["2018-06"]["archive_sha256"] is None

    r.write_tables(lake.input_dir, decisions=[r.decision("migrated", "2018-05-01")])
    second_run = by("month", run(jobs.decision_retention_archive))
    assert (
        second_run["2018-05"]["archive_sha256"]
        != first_run["2018-05"]["archive_sha256"]
    )
    assert select_columns(stored(LIVE_DECISIONS), "decision_id") == [
        {"decision_id": "young"}
    ]
    decisions = lake.table("decisions")
    assert_same_rows(
        select_columns(stored(ARCHIVE) + stored(LIVE_DECISIONS), *decisions.columns),
        decisions,
    )


@pytest.mark.usefixtures("old_and_new")
def test_retention_keeps_live_rows_on_archive_mismatch(lake, run, stored, crash_before):
    with crash_before(ARCHIVE):
        run(jobs.decision_retention_archive)
    mismatched_df = (
        lake.table("decisions")
        .filter("decision_id = 'old'")
        .fillna({"currency": "XXX"})
    )
    lake.stored(ARCHIVE).append(mismatched_df.selectExpr("*", "'2018-05' AS month"))
    with pytest.raises(ArchiveMismatch, match="2018-05"):
        run(jobs.decision_retention_archive)
    assert len(stored(LIVE_DECISIONS)) == 2


def test_erasure_pseudonymises_exactly_the_profiles_that_are_due(
    spark, dirty_dir, expected
):
    # The salts are dummy test values.
    actual, other_salt_result = (
        by("internal_uuid", jobs.profile_erasure(spark, dirty_dir, salt=salt))
        for salt in "ab"
    )
    count_rows = expected.query(
        """SELECT internal_uuid, count(*) AS n
           FROM known_customers JOIN decision_snapshots USING (customer_key) GROUP BY 1"""
    )
    snapshot_counts = {row["internal_uuid"]: row["n"] for row in count_rows}
    pseudonyms = {}
    assert len(actual) == len(expected.rows("source_profiles"))
    for profile in expected.rows("source_profiles"):
        uuid = profile["internal_uuid"]
        requested_at = profile["erasure_requested_at"]
        row = actual[uuid]
        if not requested_at or requested_at > r.at("2025-06-30 18:00"):
            assert row == {column: profile.get(column) for column in row} | {
                "erased": False
            }
            continue
        assert (row["erased"], row["dob"], row["snapshots_kept"]) == (
            True,
            None,
            snapshot_counts.get(uuid, 0),
        )
        for column in PSEUDONYMISED_COLUMNS:
            if profile[column] is None:
                assert row[column] is None
            else:
                assert re.fullmatch("[0-9a-f]{64}", row[column])
                assert row[column] not in (
                    sha256(profile[column]),
                    other_salt_result[uuid][column],
                )
                assert (
                    pseudonyms.setdefault((column, profile[column]), row[column])
                    == row[column]
                )
    assert len(set(pseudonyms.values())) == len(pseudonyms) > 0


def test_pseudonyms_are_not_rehashed_when_erased_profiles_are_reprocessed(
    lake, run, stored, tmp_path
):
    timestamps = {
        "created_at": r.at("2025-01-01"),
        "erasure_requested_at": r.at("2025-02-01"),
    }
    r.write_tables(
        lake.input_dir,
        source_profiles=[
            {"internal_uuid": "u", "full_name": "Private Name", **timestamps}
        ],
    )
    erased = run(jobs.profile_erasure)
    assert "Private Name" not in str(stored(ERASED_PROFILES))
    erased_input_dir = r.write_tables(
        tmp_path / "fed_back", source_profiles=stored(ERASED_PROFILES)
    )
    assert_same_rows(
        jobs.profile_erasure(lake.spark, erased_input_dir, lake.output_dir), erased
    )


def test_export_and_parity_checks_filter_by_since_date(lake, run):
    decisions = [
        r.decision("old", "2025-05-31 23:59:59"),
        r.decision("new", "2025-06-01"),
    ]
    r.write_tables(lake.input_dir, decisions=decisions, warehouse_decisions=decisions)
    since = r.day("2025-06-01")
    merged = run(jobs.warehouse_export_merge, since=since)
    assert {row["decision_id"]: row["origin"] for row in merged} == {
        "old": "kept",
        "new": "staged",
    }
    for job in (jobs.warehouse_fingerprint_parity, jobs.warehouse_checksum_parity):
        assert select_columns(run(job, since=since), "day", "passed") == [
            {"day": since, "passed": True}
        ]


def test_erasure_leaves_no_plaintext_pii_in_output_files(lake, run):
    timestamps = {
        "created_at": r.at("2025-01-01"),
        "erasure_requested_at": r.at("2025-03-01"),
    }
    profile = {
        "internal_uuid": "u",
        "full_name": "Private Name",
        "dob": r.day("1987-06-05"),
        **timestamps,
    }
    r.write_tables(lake.input_dir, source_profiles=[profile])
    assert (
        run(jobs.profile_erasure, as_of=r.at("2025-02-01"))[0]["full_name"]
        == "Private Name"
    )
    assert run(jobs.profile_erasure)[0]["erased"]
    files = Path(lake.output_dir).rglob("*.parquet")
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(rows) == 2
    assert "Private" not in str(rows)
    assert {row["dob"] for row in rows} == {None}


def test_residue_audit_counts_each_record_once_and_only_for_due_requests(lake, run):
    profiles = [
        {
            "internal_uuid": uuid,
            "created_at": r.at("2025-01-01"),
            "erasure_requested_at": r.at(requested_at),
        }
        for uuid, requested_at in (("due", "2025-05-01"), ("not-yet", "2025-07-01"))
    ]
    profiles[0]["emirates_id"] = r.make_national_id(1)
    r.write_tables(
        lake.input_dir,
        source_profiles=profiles,
        identity_observations=[
            r.observation(1, internal_uuid=" DUE", emirates_id=r.make_national_id(1)),
            r.observation(2, internal_uuid="not-yet"),
        ],
        bronze_objects=[
            r.bureau_file(batch, r.subject(r.make_national_id(1))) for batch in "ab"
        ],
    )
    actual = {
        row["store"]: (row["records"], row["overdue"])
        for row in run(jobs.erasure_residue_audit)
    }
    assert actual == {"identity_observations": (1, True), "bureau_reports": (2, True)}

"""Tests for block reads of large files and checkpointed file discovery. All data is synthetic."""

import random
from hashlib import sha256
from itertools import islice, product, repeat

import pytest

from lendlake import jobs
from lendlake.functions.delimited import split_csv_records
from lendlake.operators.csv_blocks import extract_records_from_blocks
from lendlake.plans.ingest.bureau import BUREAU, read_xml_blocks
from lendlake.plans.ingest.drop_folders import raw_blocks_table
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.sources.file_blocks import compute_file_hashes, read_blocks
from lendlake.sources.lake import Lake
from lendlake.sources.landed_files import DropFolder
from tests.support import rows as r
from tests.support.compare import assert_same_rows, by


@pytest.fixture
def drop(tmp_path, lake, settings):
    """Force small splits and blocks; return a writer for a folder named with special characters."""
    settings({"spark.sql.files.maxPartitionBytes": 700})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    folder = tmp_path / "drop é+%20"
    folder.mkdir()

    def write_files(files):
        for name, text in files.items():
            (folder / name).write_bytes(text.encode())
        return str(folder)

    return write_files


def compare_whole_and_block_loads(lake, job, feed, folder):
    """Assert that whole-file and block loads match, and return the block load's rows and errors."""
    whole_file_lake = Lake(lake.spark, folder, f"{lake.output_dir}-whole")
    block_load_df = job(lake.spark, folder, lake.output_dir, max_body_bytes=0)
    assert_same_rows(block_load_df, job(lake.spark, folder, whole_file_lake.output_dir))
    for table in (feed.errors, feed.ledger):
        assert_same_rows(
            *(
                target.stored(table).read().drop("run_id")
                for target in (lake, whole_file_lake)
            )
        )
    return block_load_df.collect(), {
        row.error for row in lake.stored(feed.errors).read().collect()
    }


def test_block_reads_preserve_bytes_and_records_of_random_text(lake, drop):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", ".", "é"]
    texts = {
        f"[{n}].csv": bom + "".join(rng.choices(tokens, k=900)) + suffix
        for n, (bom, suffix) in enumerate(product(["", "\ufeff"], ["\n", '"']))
    }
    files_df = DropFolder(lake.spark, drop(texts), "*.csv", "'test'").scan()
    blocks_df = read_blocks(files_df, "\n")
    assert blocks_df.select("block.split").distinct().count() > 1
    assert by("sha256_hex", compute_file_hashes(blocks_df)).keys() == {
        sha256(text.encode()).hexdigest() for text in texts.values()
    }
    expected_df = files_df.selectExpr(
        "object_id", f"posexplode({split_csv_records('body')})"
    )
    assert sorted(extract_records_from_blocks(blocks_df).collect()) == sorted(
        expected_df.collect()
    )


def test_profile_block_load_matches_whole_file_rows_and_errors(lake, drop):
    lines = [r.profile_line(n % 15, f'Name "{n}",\nof two lines') for n in range(20)]
    lines += [r.profile_line(20, dob="soon"), ["short"]]
    exports = {
        "good.csv": r.profile_file("2025-06-25", *lines)["body"],
        "other.csv": r.profile_file("2025-06-25", *lines[:3], header=["id"])["body"],
    }
    rows, errors = compare_whole_and_block_loads(
        lake, jobs.profile_folder_load, PROFILES, drop(exports)
    )
    assert len(rows) == 15
    assert errors == {"unreadable_dob", "wrong_field_count", "unexpected_header"}


def test_bureau_block_load_matches_whole_file_and_rejects_truncated_xml(
    lake, drop, stored
):
    subjects = [
        r.subject(f"p{n % 9}", n, "<Dpd30Plus> é </Dpd30Plus>") for n in range(12)
    ]
    subjects += [
        f"<Page><Subject>{r.subject('nested')}<!-- </Subject> --></Subject></Page>"
    ]
    files = {
        "good.xml": r.bureau_file("B1", *subjects)["body"],
        "cut.xml": r.bureau_file("B2", *subjects)["body"][:-2],
        "undated.xml": r.bureau_file("B3", *subjects, report_ts="soon")["body"],
    }
    rows, errors = compare_whole_and_block_loads(
        lake, jobs.bureau_folder_ingest, BUREAU, drop(files)
    )
    assert [row.bureau_batch_id for row in rows] == ["B1"] * 10
    assert errors == {"malformed_xml", "unreadable_report_ts", "missing_emirates_id"}
    blocks = [
        block
        for block in stored(raw_blocks_table(BUREAU))
        if block["external_id"] == "good"
    ]
    blocks.sort(key=lambda block: tuple(block["block"].values()))
    assert b"".join(block["content"] for block in blocks) == files["good.xml"].encode()


def test_read_xml_blocks_yields_subjects_lazily():
    infinite_blocks = (
        b"<Report>" * (n == 0) + block
        for n, block in enumerate(repeat(b"<Subject/>" * 2))
    )
    assert [
        batch["earlier"] for batch in islice(read_xml_blocks(infinite_blocks), 3)
    ] == [0, 2, 4]


def test_incremental_load_reads_only_new_files_and_logs_empty_files(
    lake, drop, stored, crash_before
):
    def load(**files):
        folder = drop({f"{name}.xml": body for name, body in files.items()})
        result_df = jobs.bureau_folder_ingest(
            lake.spark, folder, lake.output_dir, incremental=True
        )
        return by("bureau_batch_id", result_df).keys()

    first_xml, second_xml = (
        r.bureau_file(batch_id, r.subject("p1"))["body"] for batch_id in ("B1", "B2")
    )
    assert load(first=first_xml) == {"B1"}
    with crash_before(BUREAU.ledger):
        load(first="not read again", second=second_xml, empty="")
    assert load() == {"B1", "B2"}
    assert by("external_id", stored(BUREAU.ledger)).keys() == {
        "first",
        "second",
        "empty",
    }
    assert [row["error"] for row in stored(BUREAU.errors)] == ["malformed_xml"]

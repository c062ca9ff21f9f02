"""Load daily customer profile CSV exports and detect changes between snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lendlake.functions.delimited import split_csv_fields, split_csv_records
from lendlake.functions.identifiers import UUID_FORMAT, matches_format
from lendlake.functions.sql import (
    labels_where,
    literal,
    literals,
    map_of,
    struct_of,
    with_computed,
)
from lendlake.functions.times import parse_date, parse_timestamp
from lendlake.operators.csv_blocks import extract_records_from_blocks
from lendlake.operators.picks import MergeRule, Pick
from lendlake.plans.ingest.drop_folders import MAX_BODY_BYTES, BlockParser, load_folder
from lendlake.plans.ingest.loading import Feed, load_feed
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.landed_files import DropFolder
from lendlake.sources.store import TableSpec

# Export columns in file order, and the registered know-your-customer (KYC) statuses.
ATTRIBUTES = (
    "full_name",
    "dob",
    "phone_e164",
    "email_norm",
    "emirates_id",
    "kyc_status",
)
HEADER = ("internal_uuid", *ATTRIBUTES, "effective_ts")
KYC_STATUSES = ("pending", "verified", "rejected")


def parse_export_lines(objects: DataFrame) -> DataFrame:
    """Return one row per CSV record, with string columns and an ``error`` for malformed records.

    The header is at position 0, so every file has at least one row. If the header does not start
    with the expected columns, only the header row is returned for that file.
    """
    with_header_df = _with_header(
        with_computed(objects, records=split_csv_records("body")), "get(records, 0)"
    )
    return _parse_csv_fields(
        with_header_df.selectExpr(
            "*",
            "posexplode(IF(header_ok, records, array(get(records, 0)))) AS (position, record)",
        )
    )


def _parse_block_lines(objects: DataFrame, blocks: DataFrame) -> DataFrame:
    records = materialize(extract_records_from_blocks(blocks))
    header_records = objects.join(records.filter("position = 0"), "object_id")
    headers = broadcast(
        _with_header(header_records, "record").drop("position", "record")
    )
    return _parse_csv_fields(
        records.join(headers, "object_id").filter("header_ok OR position = 0")
    )


def _with_header(files: DataFrame, header_expr: str) -> DataFrame:
    with_header_df = with_computed(
        files,
        header=split_csv_fields(header_expr),
        snapshot_date=parse_date("external_id"),
    )
    return with_header_df.selectExpr(
        "*",
        "array_size(header) AS width",
        f"slice(header, 1, {len(HEADER)}) <=> array({literals(HEADER)}) AS header_ok",
    )


def _parse_csv_fields(records: DataFrame) -> DataFrame:
    return with_computed(records, fields=split_csv_fields("record")).selectExpr(
        "object_id",
        "received_at",
        "snapshot_date",
        "position",
        "record",
        """CASE WHEN NOT header_ok THEN 'unexpected_header'
                WHEN size(fields) != width THEN 'wrong_field_count' END AS error""",
        *(
            f"nullif(get(fields, {i}), '') AS {column}"
            for i, column in enumerate(HEADER)
        ),
    )


def parse_profile_records(objects: DataFrame) -> DataFrame:
    """Parse exports into typed records. Rejected records keep their raw text for quarantine."""
    return _cast_and_validate(parse_export_lines(objects))


def _cast_and_validate(lines: DataFrame) -> DataFrame:
    lines = lines.filter("position > 0 OR error IS NOT NULL")
    typed_df = with_computed(
        lines, birth_date=parse_date("dob"), effective=parse_timestamp("effective_ts")
    )
    validated_df = with_computed(
        typed_df,
        rejection=f"""CASE
            WHEN error IS NOT NULL THEN error
            WHEN {matches_format("internal_uuid", UUID_FORMAT)} IS NOT TRUE THEN 'invalid_uuid'
            WHEN effective IS NULL THEN 'unreadable_effective_ts'
            WHEN birth_date IS NULL AND dob IS NOT NULL THEN 'unreadable_dob' END""",
    )
    return validated_df.selectExpr(
        "object_id",
        "received_at",
        "snapshot_date",
        "position",
        "rejection AS error",
        "IF(rejection IS NULL, NULL, record) AS record",
        "lower(internal_uuid) AS internal_uuid",
        *(column for column in ATTRIBUTES if column != "dob"),
        "birth_date AS dob",
        "effective AS effective_ts",
        "object_id AS raw_object_id",
    )


PROFILES = Feed(
    name="internal_profile",
    sources=("internal_profile",),
    parse=lambda lake, objects: parse_profile_records(objects),
    table=TableSpec(
        "silver/profiles",
        key=("internal_uuid",),
        merge=MergeRule(
            latest=Pick(
                ("effective_ts", "received_at", "raw_object_id", "position"), ATTRIBUTES
            )
        ),
    ),
)


def profile_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed exports into the profile table, keeping the latest record per customer.

    Records that fail parsing are quarantined with the reason. Profiles missing from later exports
    are not deleted.
    """
    profiles = load_feed(Lake(spark, input_dir, output_dir), PROFILES)
    return profiles.selectExpr(*HEADER, "raw_object_id")


def profile_folder_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    incremental: bool = False,
    max_body_bytes: int = MAX_BODY_BYTES,
) -> DataFrame:
    """Load ``snapshot_date=<day>/*.csv`` files from a folder into the profile table.

    A file of over ``max_body_bytes`` is split among tasks, with the same rows and errors. If
    ``incremental``, a checkpoint tells which paths are new, and a replaced file is not read again.
    """
    source_expr = literal(PROFILES.name)
    folder = DropFolder(
        spark, input_dir, "*.csv", source_expr, max_body_bytes=max_body_bytes
    )
    block_parser = BlockParser(
        "\n",
        lambda files, blocks: _cast_and_validate(_parse_block_lines(files, blocks)),
    )
    lake = Lake(spark, input_dir, output_dir)
    profiles = load_folder(lake, PROFILES, folder, incremental, block_parser)
    return profiles.selectExpr(*HEADER, "raw_object_id")


def profile_export_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a change feed of inserts, updates and deletes from the daily full snapshots.

    Each snapshot is compared with the previous available one. A newer ``effective_ts`` alone is not
    an update, and a deleted profile that reappears is emitted as an insert.
    """
    records = parse_profile_records(PROFILES.objects(Lake(spark, input_dir)))
    snapshots = materialize(
        PROFILES.merged(
            records.filter("snapshot_date IS NOT NULL"), "snapshot_date"
        ).selectExpr(
            "snapshot_date", "internal_uuid", f"{struct_of(ATTRIBUTES)} AS profile"
        )
    )
    snapshot_dates = sorted(
        row.snapshot_date
        for row in snapshots.select("snapshot_date").distinct().collect()
    )
    next_date_map = map_of(dict(pairwise(snapshot_dates)), "date, date")

    window = "OVER (PARTITION BY internal_uuid ORDER BY snapshot_date)"
    compared_df = snapshots.selectExpr(
        "*",
        f"lag(profile) {window} AS previous",
        f"{next_date_map}[lag(snapshot_date) {window}] <=> snapshot_date AS continues",
        f"nullif({next_date_map}[snapshot_date], lead(snapshot_date) {window}) AS gone_on",
    )
    changed_columns_expr = labels_where(
        {
            name: f"continues AND NOT profile.{name} <=> previous.{name}"
            for name in sorted(ATTRIBUTES)
        }
    )
    changes = compared_df.selectExpr(
        "internal_uuid",
        f"""inline(array(
                struct(snapshot_date, IF(continues, 'update', 'insert') AS change,
                       {changed_columns_expr} AS changed_columns),
                struct(gone_on AS snapshot_date, 'delete' AS change,
                       array() AS changed_columns)))""",
    )
    return changes.filter(
        "snapshot_date IS NOT NULL AND (change != 'update' OR size(changed_columns) > 0)"
    ).selectExpr("snapshot_date", "internal_uuid", "change", "changed_columns")

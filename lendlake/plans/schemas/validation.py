"""Validation of raw payloads, silver rows and snapshots against their registered JSON schemas."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.functions.documents import to_json_text, with_json
from lendlake.functions.sql import exprs, literal, literals, map_of, struct_of
from lendlake.operators.json_schema import SchemaSet
from lendlake.operators.picks import latest_per_key
from lendlake.plans.decisions.evidence import (
    PAYLOAD_JSON_FIELDS,
    PAYLOAD_TEXT_FIELDS,
    all_snapshots,
)
from lendlake.plans.ingest.bureau import BUREAU, flags_as_map
from lendlake.plans.ingest.profiles import HEADER, PROFILES
from lendlake.plans.quality.alerts import raise_alert
from lendlake.sources.catalogue import (
    PRECEDENCE_COLUMNS,
    Catalogue,
    collect_config_entries,
)
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import TableSpec

# Maps each feed with JSON payloads to its source name in the schema registry.
JSON_FEEDS = {
    "fraud_req": "fraud_request",
    "fraud_res": "fraud_response",
    "aml": "aml_webhook",
}

VIOLATION_LOG = TableSpec("audit/contract_violations")
VALIDATION_TOTALS = TableSpec(
    "audit/validation_totals",
    columns="""
        run_id string, source string, unchecked bigint, checked bigint, failing bigint,
        newly_rejected bigint""",
)


class ContractViolation(ValueError):
    """Raised when payloads do not conform to their registered schema."""


def major_version(version: str) -> str:
    """Return a SQL expression for the major version (the part before the first dot)."""
    return f"substring_index({version}, '.', 1)"


def registered_schemas(catalogue: Catalogue) -> list[str]:
    """Return all feed schemas, highest precedence first, for resolving schema references."""
    entries = collect_config_entries(
        catalogue.entries("feed_schema").select(*PRECEDENCE_COLUMNS, "json_schema")
    )
    return [entry.json_schema for entry in sorted(entries, reverse=True)]


def _compile_schemas(
    catalogue: Catalogue, key_expr: str, condition: str = "true"
) -> tuple[SchemaSet, dict[str, int | None]]:
    """Compile the highest-precedence schema for each value of ``key_expr``.

    Return the schema set and a mapping from key to schema index (None if the schema is unreadable).
    """
    entries = catalogue.entries("feed_schema").filter(condition)
    candidates = entries.selectExpr(
        f"{key_expr} AS selector", "json_schema", *PRECEDENCE_COLUMNS
    )
    schemas = SchemaSet(cache(partial(registered_schemas, catalogue)))
    indexes = {}
    for entry in sorted(
        collect_config_entries(
            latest_per_key(candidates, ["selector"], PRECEDENCE_COLUMNS)
        )
    ):
        indexes[entry.selector] = schemas.add(entry.json_schema)
    return schemas, indexes


def _schema_index_expr(key_expr: str, indexes: dict[str, int | None]) -> str:
    return f"{map_of(indexes, 'string, int')}[{key_expr}]"


def _store_validation_totals(
    lake: Lake,
    run_id: str,
    records: DataFrame,
    failures: DataFrame,
    checked: str = "true",
) -> None:
    """Append the unchecked, checked and failing row counts per source to the totals table."""
    outcomes = records.selectExpr(
        "source", f"IF({checked}, 'checked', 'unchecked') AS outcome"
    ).union(failures.selectExpr("source", "'failing'"))
    totals = outcomes.groupBy("source").agg(
        *exprs(
            *(
                f"count_if(outcome = '{o}') AS {o}"
                for o in ("unchecked", "checked", "failing")
            )
        )
    )
    lake.stored(VALIDATION_TOTALS).append(
        totals.selectExpr(f"{literal(run_id)} AS run_id", "*")
    )


def find_payload_violations(objects: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Validate each raw JSON object against its tagged schema and return the violations.

    Schemas are selected by major version, since minor versions are additive.
    """

    def schema_key_expr(source: str, version: str) -> str:
        return f"concat({major_version(version)}, '.', {source})"

    schemas, indexes = _compile_schemas(catalogue, schema_key_expr("source", "version"))
    index_expr = _schema_index_expr(
        schema_key_expr("schema_source", "schema_version"), indexes
    )
    documents = with_json(objects, "body", "document").selectExpr(
        "*",
        f"{index_expr} AS schema_number",
        f"""CASE WHEN (schema_source != '' AND schema_version != '') IS NOT TRUE THEN 'untagged'
                 WHEN {index_expr} IS NULL THEN 'no_schema'
                 WHEN document IS NULL THEN 'not_json' END AS problem""",
    )
    return schemas.violations(documents, ["object_id", "source"])


def payload_contract_violations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate every raw JSON payload against its registered schema, listing each violation.

    Violations are logged with their messages, along with totals per source. If ``strict``, any
    violation raises :class:`ContractViolation` after logging.
    """
    lake = Lake(spark, input_dir, output_dir)
    run_id = new_run_id()
    objects = lake.table("bronze_objects").filter(f"source IN ({literals(JSON_FEEDS)})")
    violations = find_payload_violations(objects, lake.catalogue)
    logged = lake.stored(VIOLATION_LOG).append(
        violations.selectExpr(f"{literal(run_id)} AS run_id", "*")
    )
    _store_validation_totals(
        lake, run_id, objects, logged.select("source", "object_id").distinct()
    )
    if strict and (violation := logged.first()):
        raise ContractViolation(
            f"object {violation.object_id}: {violation.path} {violation.message}"
        )
    return logged.select("object_id", "path", "keyword", "property").distinct()


def row_contract_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate silver bureau reports and profiles against their active row schemas."""
    return row_violations(Lake(spark, input_dir, output_dir))


def row_violations(lake: Lake) -> DataFrame:
    """Return the failing rows with their violations.

    If a source's schema is unreadable, its rows are skipped and an alert is raised.
    """
    condition = (
        f"status = 'active' AND source IN ({literals([BUREAU.name, PROFILES.name])})"
    )
    schemas, indexes = _compile_schemas(lake.catalogue, "source", condition)
    index_expr = _schema_index_expr("source", indexes)
    run_id = new_run_id()
    if unreadable := [source for source, index in indexes.items() if index is None]:
        raise_alert(
            lake,
            run_id,
            "Rows went unchecked, as their schema is unreadable",
            unreadable,
        )
    report_struct = f"""struct(emirates_id, bureau_batch_id, report_ts, bureau_score,
                        {flags_as_map("delinquency_flags")} AS delinquency_flags)"""
    reports = BUREAU.conformed(lake).selectExpr(
        f"{literal(BUREAU.name)} AS source",
        "concat(emirates_id, '|', bureau_batch_id) AS record_id",
        f"{to_json_text(report_struct)} AS record",
    )
    profiles = PROFILES.conformed(lake).selectExpr(
        literal(PROFILES.name), "internal_uuid", to_json_text(struct_of(HEADER))
    )
    records = materialize(reports.union(profiles))
    documents = records.filter(f"{index_expr} IS NOT NULL").selectExpr(
        "*",
        f"{index_expr} AS schema_number",
        "explode(array(parse_json(record))) AS document",
        "string(NULL) AS problem",
    )
    failures = materialize(
        schemas.violations(documents, ["source", "record_id"])
        .groupBy("source", "record_id")
        .agg(expr("sort_array(collect_set(concat(path, ':', keyword))) AS violations"))
    )
    _store_validation_totals(
        lake, run_id, records, failures, checked=f"{index_expr} IS NOT NULL"
    )
    return failures


def snapshot_contract_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-validate stored snapshots against the schema version that each one declares.

    Legacy snapshots without a schema version are validated against major version 1.
    """
    return (
        snapshot_violations(Lake(spark, input_dir, output_dir))
        .drop("schema_path")
        .distinct()
    )


def snapshot_violations(lake: Lake) -> DataFrame:
    """Return one row per snapshot and failed schema constraint."""
    condition = "source = 'decision_input_snapshot'"
    schemas, indexes = _compile_schemas(
        lake.catalogue, major_version("version"), condition
    )
    snapshots = all_snapshots(lake)
    for column in PAYLOAD_JSON_FIELDS:
        snapshots = with_json(snapshots, column, f"parsed_{column}")
    fields = [
        *PAYLOAD_TEXT_FIELDS,
        *(f"parsed_{column} AS {column}" for column in PAYLOAD_JSON_FIELDS),
    ]
    index_expr = _schema_index_expr(
        f"coalesce({major_version('schema_version')}, '1')", indexes
    )
    has_parse_error = " OR ".join(
        f"parsed_{column} IS NULL" for column in PAYLOAD_JSON_FIELDS
    )
    documents = snapshots.selectExpr(
        "snapshot_id",
        f"{index_expr} AS schema_number",
        f"""IF(schema_version IS NULL, to_variant_object({struct_of(fields)}),
               to_variant_object({struct_of([*fields, "schema_version"])})) AS document""",
        f"""CASE WHEN {index_expr} IS NULL THEN 'no_schema'
                 WHEN {has_parse_error} THEN 'not_json' END AS problem""",
    )
    return schemas.violations(documents, ["snapshot_id"]).drop("message")

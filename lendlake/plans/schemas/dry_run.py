"""Dry run of a proposed schema against historical payloads, before it is registered."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.documents import with_json
from lendlake.functions.sql import literal
from lendlake.operators.joins import prefilter
from lendlake.operators.json_schema import SchemaSet
from lendlake.plans.schemas.validation import (
    JSON_FEEDS,
    VALIDATION_TOTALS,
    find_payload_violations,
    registered_schemas,
)
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id

# Proposed fraud response schema: rejects the "block" band and caps reason code count and length.
STRICT_FRAUD_RESPONSE_SCHEMA = json.dumps(
    {
        "type": "object",
        "maxProperties": 6,
        "properties": {
            "score": {
                "anyOf": [
                    {"type": "null"},
                    {"type": "number", "exclusiveMaximum": 1000},
                ]
            },
            "risk_band": {"not": {"const": "block"}},
            "reason_codes": {
                "maxItems": 3,
                "uniqueItems": True,
                "items": {"maxLength": 13},
            },
        },
    }
)


def schema_change_dry_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: str = "fraud_res",
    schema: str = STRICT_FRAUD_RESPONSE_SCHEMA,
) -> DataFrame:
    """List a source's payloads that a proposed JSON schema would reject, by failed constraint.

    ``newly_rejected`` flags payloads that currently pass their registered schema. Non-JSON bodies
    are skipped. Validation totals are persisted, and the registry is not modified. A schema with
    any unsupported keyword raises an error.
    """
    if source not in JSON_FEEDS:
        raise ValueError(
            f"unknown source {source!r}; choose from {', '.join(JSON_FEEDS)}"
        )
    lake = Lake(spark, input_dir, output_dir)
    schemas = SchemaSet(partial(registered_schemas, lake.catalogue))
    objects = lake.table("bronze_objects").filter(f"source = {literal(source)}")
    documents = with_json(objects, "body", "document").selectExpr(
        "*",
        f"{schemas.add(schema, strict=True)} AS schema_number",
        "IF(document IS NULL, 'not_json', NULL) AS problem",
    )
    violations = materialize(schemas.violations(documents, ["object_id"]))
    baseline = find_payload_violations(
        prefilter(objects, violations, "object_id"), lake.catalogue
    )
    already_rejected = baseline.selectExpr("object_id", "true AS rejected").distinct()
    results = materialize(violations.join(already_rejected, "object_id", "left"))

    is_json = "keyword != 'not_json'"
    lake.stored(VALIDATION_TOTALS).append(
        results.selectExpr(
            f"{literal(new_run_id())} AS run_id",
            f"{literal(source)} AS source",
            f"{objects.count()} - count_if(NOT {is_json}) AS checked",
            f"count(DISTINCT IF({is_json}, object_id, NULL)) AS failing",
            "count(DISTINCT IF(rejected, NULL, object_id)) AS newly_rejected",
        )
    )
    output_columns = (
        "object_id",
        "path",
        "schema_path",
        "rejected IS NULL AS newly_rejected",
    )
    return results.filter(is_json).selectExpr(*output_columns).distinct()

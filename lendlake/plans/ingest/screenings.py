"""Verify anti-money-laundering (AML) webhooks and conform them to one row per screening event."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.documents import (
    integer_text_at,
    members_at,
    string_at,
    with_json_object,
)
from lendlake.functions.hashing import hmac_sha256
from lendlake.functions.identifiers import trim_whitespace
from lendlake.functions.sql import with_computed
from lendlake.functions.times import parse_date, parse_timestamp
from lendlake.operators.picks import MergeRule, Pick
from lendlake.plans.ingest.loading import Feed, load_feed
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

# Screening statuses registered by the vendor.
SCREENING_STATUSES = ("clear", "potential_match", "match", "error", "in_progress")


def _non_empty_string_at(path: str) -> str:
    return f"nullif({string_at('payload', path)}, '')"


def _identifier_at(path: str) -> str:
    return f"coalesce({_non_empty_string_at(path)}, nullif({integer_text_at('payload', path)}, '0'))"


def validate_deliveries(objects: DataFrame, secret: str) -> DataFrame:
    """Add each webhook's ``verdict`` and, if accepted, its ``event_id`` and parsed ``payload``.

    A body is parsed only after its HMAC signature has been verified.
    """
    signature_checked_df = with_computed(
        objects,
        signed=f"{trim_whitespace('signature')} <=> {hmac_sha256('body', secret)}",
    )
    parsed_df = with_computed(
        with_json_object(signature_checked_df, "IF(signed, body, NULL)", "payload"),
        event_id=f"coalesce({_identifier_at('$.event_id')}, {_identifier_at('$.id')})",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (signed)",
        """CASE WHEN NOT signed THEN 'invalid_signature'
                WHEN payload IS NULL THEN 'invalid_json'
                WHEN event_id IS NULL THEN 'missing_event_id' ELSE 'accepted' END AS verdict""",
    )


def parse_screening_records(objects: DataFrame, secret: str) -> DataFrame:
    """Parse each delivery into a record. The legacy ``id`` and ``ts`` fields are also supported."""
    extracted_df = with_computed(
        validate_deliveries(objects, secret),
        time_text=f"coalesce({_non_empty_string_at('$.screening_ts')}, {_non_empty_string_at('$.ts')})",
        dob_text=_non_empty_string_at("$.subject.dob"),
    )
    typed_df = with_computed(
        extracted_df, stated_ts=parse_timestamp("time_text"), dob=parse_date("dob_text")
    )
    return typed_df.selectExpr(
        "object_id",
        "received_at",
        "0 AS position",
        """CASE WHEN verdict != 'accepted' THEN verdict
                WHEN stated_ts IS NULL AND time_text IS NOT NULL THEN 'unreadable_screening_ts'
                WHEN dob IS NULL AND dob_text IS NOT NULL THEN 'unreadable_dob' END AS error""",
        "event_id AS aml_event_id",
        "received_at AS created_at",
        "object_id AS first_object_id",
        f"{_non_empty_string_at('$.subject.full_name')} AS full_name",
        "dob",
        "object_id AS raw_object_id",
        "stated_ts",
        "coalesce(stated_ts, received_at) AS screening_ts",
        f"lower(coalesce({_non_empty_string_at('$.status')}, 'unknown')) AS status",
        "to_json(variant_get(payload, '$.match_details')) AS match_details",
        f"""coalesce(sort_array(map_keys({members_at("payload", "$.match_details")})), array())
            AS detail_keys""",
    )


SCREENINGS = Feed(
    name="aml",
    sources=("aml",),
    parse=lambda lake, objects: parse_screening_records(objects, lake.webhook_secret),
    table=TableSpec(
        "silver/screenings",
        key=("aml_event_id",),
        merge=MergeRule(
            earliest=Pick(
                by=("created_at", "first_object_id"), values=("full_name", "dob")
            ),
            latest=Pick(
                by=("received_at", "raw_object_id"),
                values=("screening_ts", "status", "match_details", "detail_keys"),
            ),
        ),
    ),
)


def aml_reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_objects: int | None = None,
) -> DataFrame:
    """Upsert verified webhooks into the screening table, deduplicated by event ID.

    The subject comes from an event's earliest delivery and the outcome from its latest. A run loads
    all unprocessed objects, or only the oldest ``max_objects`` to clear a backlog in batches.
    """
    screenings = load_feed(
        Lake(spark, input_dir, output_dir), SCREENINGS, max_objects=max_objects
    )
    return screenings.selectExpr(
        "aml_event_id",
        "full_name",
        "dob",
        "screening_ts",
        "status",
        "detail_keys",
        "raw_object_id",
        "created_at",
    )

"""Must-pass data contract checks, defined as rules that the quality gate can enforce.

The monitoring jobs report on these checks over the full history. These rules validate only the
last day's deliveries, so one bad file does not block publication indefinitely.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import literal, literals, with_computed
from lendlake.plans.decisions.evidence import all_snapshots, with_payload
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.monitoring.feed_checks import (
    MIN_PARSE_RATE,
    export_quality,
    file_quality,
)
from lendlake.plans.quality.gate import check_rules
from lendlake.plans.quality.rules import MUST_PASS, Rule, Violations
from lendlake.plans.schemas.validation import JSON_FEEDS, find_payload_violations
from lendlake.sources.lake import Lake


def contract_rules(
    as_of: datetime = AS_OF, window: timedelta = timedelta(hours=24)
) -> list[Rule]:
    """Build the contract rules for data received or written in the ``window`` up to ``as_of``."""
    in_window = f"BETWEEN {literal(as_of - window)} AND {literal(as_of)}"

    def get_bureau_file_quality(lake: Lake) -> DataFrame:
        return file_quality(BUREAU.objects(lake).filter(f"received_at {in_window}"))

    def get_profile_export_quality(lake: Lake) -> DataFrame:
        return export_quality(PROFILES.objects(lake).filter(f"received_at {in_window}"))

    def find_invalid_payloads(lake: Lake) -> DataFrame:
        objects = lake.table("bronze_objects").filter(
            f"source IN ({literals(JSON_FEEDS)})"
        )
        violations = find_payload_violations(
            objects.filter(f"received_at {in_window}"), lake.catalogue
        )
        return violations.select("object_id").distinct()

    def get_recent_decisions(lake: Lake) -> DataFrame:
        return lake.table("decisions").filter(f"requested_at {in_window}")

    def find_unscored_decisions(lake: Lake) -> DataFrame:
        scored_ids = FRAUD.conformed(lake, "decision_id")
        return get_recent_decisions(lake).join(scored_ids, "decision_id", "left_anti")

    def count_by_decision_id(lake: Lake) -> DataFrame:
        return get_recent_decisions(lake).groupBy("decision_id").count()

    def verify_snapshot_hashes(lake: Lake) -> DataFrame:
        payloads = with_payload(all_snapshots(lake).filter(f"snapshot_ts {in_window}"))
        return with_computed(payloads, intact="sha2(payload, 256) <=> sha256_hex")

    rule_specs = {
        "bronze_payload_conforms_to_schema": (
            "validity",
            Violations(find_invalid_payloads, "true", "object_id"),
        ),
        "silver_aecb_batch_id_present": (
            "completeness",
            Violations(
                get_bureau_file_quality, "readable AND NOT has_batch_id", "object_id"
            ),
        ),
        "silver_aecb_file_parse_success": (
            "completeness",
            Violations(
                get_bureau_file_quality,
                f"NOT readable OR parse_rate < {literal(MIN_PARSE_RATE)}",
                "object_id",
            ),
        ),
        "silver_internal_profile_export_valid": (
            "validity",
            Violations(get_profile_export_quality, "NOT must_pass", "snapshot_date"),
        ),
        "gold_approved_decision_has_fraud_score": (
            "referential",
            Violations(
                find_unscored_decisions, "decision_status = 'approved'", "decision_id"
            ),
        ),
        "gold_decision_duplicate_id": (
            "uniqueness",
            Violations(count_by_decision_id, "count > 1", "decision_id"),
        ),
        "gold_snapshot_hash_matches_canonical_json": (
            "consistency",
            Violations(verify_snapshot_hashes, "NOT intact", "snapshot_id"),
        ),
    }
    return [
        Rule(rule_id, MUST_PASS, rule_id.partition("_")[0], dimension, measure)
        for rule_id, (dimension, measure) in rule_specs.items()
    ]


def dq_contract_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Validate the last day's payloads, files, approvals and snapshots against their contracts."""
    lake = Lake(spark, input_dir, output_dir)
    return check_rules(lake, contract_rules(as_of), as_of, scope={"rules": "contracts"})

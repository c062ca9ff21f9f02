"""The decision snapshot table, its hashed payload and risk signal extraction."""

from pyspark.sql import DataFrame

from lendlake.functions.canonical import canonical_object
from lendlake.functions.documents import (
    to_json_text,
    number_at,
    string_at,
    strings_at,
    with_json_object,
)
from lendlake.functions.sql import struct_of
from lendlake.operators.picks import earliest_per_key
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

SNAPSHOTS = TableSpec("gold/decision_snapshots", key=("snapshot_id",))
SNAPSHOT_ORDER = ("snapshot_ts", "snapshot_id")

# A payload contains the nullable text fields, the JSON fields and the schema version, if set.
PAYLOAD_TEXT_FIELDS = (
    "snapshot_id",
    "decision_id",
    "customer_key",
    "model_rule_version",
    "supersedes_snapshot_id",
)
PAYLOAD_JSON_FIELDS = ("identity_summary", "inputs", "dq_summary")

# Risk signals extracted from a snapshot's inputs. Each is null if missing or of the wrong type.
SIGNALS = {
    "bureau_score": number_at("_inputs", "$.aecb.bureau_score"),
    "arrears_count": "try_variant_get(_inputs, '$.aecb.delinquency_flags.Dpd30Plus', 'int')",
    "fraud_score": number_at("_inputs", "$.fraud.score"),
    "risk_band": string_at("_inputs", "$.fraud.risk_band"),
    "reason_count": f"array_size({strings_at('_inputs', '$.fraud.reason_codes')})",
    "aml_status": string_at("_inputs", "$.aml.status"),
}

# Scores outside the provider's valid range become null.
VALID_BUREAU_SCORE = "IF(bureau_score BETWEEN 300 AND 900, bureau_score, NULL)"
VALID_FRAUD_SCORE = "IF(fraud_score BETWEEN 0 AND 1000, fraud_score, NULL)"


def all_snapshots(lake: Lake) -> DataFrame:
    """Return the snapshots from the input table plus those written by jobs."""
    return lake.extended("decision_snapshots", SNAPSHOTS)


def with_payload(snapshots: DataFrame) -> DataFrame:
    """Add ``payload``: the canonical JSON to hash, or null if a JSON column is malformed.

    Shared by the write and replay paths so that both serialize snapshots identically.
    """
    unversioned = to_json_text(struct_of(PAYLOAD_TEXT_FIELDS))
    versioned = to_json_text(struct_of([*PAYLOAD_TEXT_FIELDS, "schema_version"]))
    base_json = f"IF(schema_version IS NULL, {unversioned}, {versioned})"
    return snapshots.withColumn(
        "payload", canonical_object(base_json, PAYLOAD_JSON_FIELDS)
    )


def with_signals(snapshots: DataFrame) -> DataFrame:
    """Add a column for each of ``SIGNALS``."""
    return with_json_object(snapshots, "inputs", "_inputs").selectExpr(
        *snapshots.columns, *(f"{expr} AS {name}" for name, expr in SIGNALS.items())
    )


def signals_at_approval(snapshots: DataFrame, *signal_names: str) -> DataFrame:
    """Return the given signals as of decision time, from each decision's earliest snapshot."""
    signals = with_signals(snapshots).selectExpr(
        "decision_id", *SNAPSHOT_ORDER, *signal_names
    )
    return earliest_per_key(signals, ["decision_id"], SNAPSHOT_ORDER).drop(
        *SNAPSHOT_ORDER
    )

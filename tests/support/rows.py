"""Builders for input rows. All identities, IDs, payloads and secrets are synthetic test data."""

import csv
import hashlib
import hmac
import io
import json
import os
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.plans.ingest.profiles import HEADER
from lendlake.sources.schemas import INPUT_SCHEMAS

DEMO_WEBHOOK_SECRET = "demo-webhook-secret"
DEMO_ERASURE_SALT = "demo-erasure-salt"

_id_counter = count(9_000_000)


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text):
    return text and date.fromisoformat(text)


def make_uuid(number):
    return f"{number:08x}-aaaa-4bbb-8ccc-dddddddddddd"


def make_national_id(number):
    return f"999-1990-{number:07}-1"


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))


def write_tables(base_dir, **tables):
    """Append one Parquet file to each given table and create any other missing tables empty."""
    for table in INPUT_SCHEMAS:
        path = Path(base_dir) / f"{table}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            file_id = next(_id_counter)
            temp_file = path / f"_draft-{file_id}"
            pq.write_table(
                pa.Table.from_pylist(tables.get(table, []), _arrow_schema(table)),
                temp_file,
            )
            # Streaming sources order files by modification time and need them to appear atomically.
            os.utime(temp_file, (1_700_000_000 + file_id,) * 2)
            temp_file.rename(path / f"part-{file_id}.parquet")
    return str(base_dir)


def bronze_object(source, body, when="2025-06-25 10:00", external_id=None, **more):
    object_id = more.pop("object_id", None) or next(_id_counter)
    return {
        "object_id": object_id,
        "source": source,
        "object_key": f"bronze/{source}/{object_id}",
        "external_id": external_id,
        "received_at": at(when),
        "body": body if isinstance(body, str) else json.dumps(body, ensure_ascii=False),
        **more,
    }


def sign(body, secret=DEMO_WEBHOOK_SECRET):
    return hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()


def webhook(body, when="2025-06-25 10:00", **more):
    row = bronze_object(
        "aml", body, when, schema_source="aml_webhook", schema_version="1.0"
    )
    return row | {"signature": sign(row["body"])} | more


def screening(
    event_id, name="Test Person", dob="1990-01-01", when="2025-06-25 10:00", **fields
):
    subject = {"full_name": name, "dob": dob}
    return webhook(
        {"event_id": event_id, "subject": subject, "status": "clear", **fields}, when
    )


def fraud_request(decision_id, when="2025-06-25 10:00", body=None, **more):
    body = {"phone": "+999111222333", "email": "a@b.example"} if body is None else body
    schema_tags = {"schema_source": "fraud_request", "schema_version": "1.0"}
    return bronze_object("fraud_req", body, when, decision_id, **schema_tags | more)


def fraud_response(decision_id, when="2025-06-25 10:00:01", body=None, **more):
    body = (
        {"score": 120.5, "risk_band": "low", "reason_codes": []}
        if body is None
        else body
    )
    schema_tags = {"schema_source": "fraud_response", "schema_version": "1.0"}
    return bronze_object("fraud_res", body, when, decision_id, **schema_tags | more)


def subject(emirates_id, score=700, flags=""):
    return (
        f"<Subject><EmiratesId>{emirates_id}</EmiratesId><BureauScore>{score}</BureauScore>"
        f"<Delinquencies>{flags}</Delinquencies></Subject>"
    )


def bureau_file(
    batch_id, *subjects, report_ts="2025-06-24T22:00:00Z", when="2025-06-25 01:00"
):
    body = f'<AECBReport batchId="{batch_id}" reportTs="{report_ts}">{"".join(subjects)}</AECBReport>'
    return bronze_object("aecb", body, when, batch_id)


def profile_line(
    number, name="Test Person", effective="2025-06-01 00:00:00+00", **fields
):
    row = {
        "internal_uuid": make_uuid(number),
        "full_name": name,
        "effective_ts": effective,
        **fields,
    }
    return [row.get(column, "") for column in HEADER]


def profile_file(snapshot_date, *lines, header=HEADER, when=None):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *lines])
    return bronze_object(
        "internal_profile",
        buffer.getvalue(),
        when or f"{snapshot_date} 21:00",
        snapshot_date,
    )


def customer(key, created="2024-01-01", **identifiers):
    return {"customer_key": key, "created_at": at(created), **identifiers}


def customer_merge(key, when="2025-01-01"):
    return {
        "to_customer_key": key,
        "reason": "test",
        "decided_by": "test",
        "decided_at": at(when),
    }


def observation(observation_id, source="internal", **identifiers):
    return {
        "observation_id": observation_id,
        "source": source,
        "source_record_id": f"record-{observation_id}",
        "observed_at": at("2025-06-01"),
        **identifiers,
    }


def decision(decision_id, when="2025-06-25 10:00", amount=100, **more):
    return {
        "decision_id": decision_id,
        "product_type": "bnpl",
        "requested_amount": None if amount is None else Decimal(str(amount)),
        "requested_at": at(when),
        "created_at": at(when),
        "decision_status": "approved",
        **more,
    }


def decision_without_bureau(decision_id, when, amount, product_id="tiny", **more):
    defaults = {"policy_code": "degraded_no_bureau", "product_id": product_id}
    return decision(decision_id, when, amount, **defaults | more)


def snapshot(snapshot_id, decision_id, when="2025-06-30 10:00", **more):
    return {
        "snapshot_id": snapshot_id,
        "decision_id": decision_id,
        "snapshot_ts": at(when),
        "schema_version": "1.0",
        "identity_summary": "{}",
        "inputs": '{"fraud": null, "aecb": null, "aml": null, "internal_profile": null}',
        "dq_summary": '{"must_pass": true}',
        "sha256_hex": "0" * 64,
        **more,
    }


def rule_result(
    rule_id, passed, severity="MUST_PASS", layer="gold", violation_count=None
):
    return {
        "rule_id": rule_id,
        "severity": severity,
        "layer": layer,
        "passed": passed,
        "violation_count": violation_count,
    }


def quality_run(run_id, when, *results, publish_layer="gold", status="succeeded"):
    return {
        "dq_run_id": run_id,
        "executed_at": at(when),
        "status": status,
        "publish_layer": publish_layer,
        "results": list(results),
    }


def ingestion_run(source, start_time, status="SUCCEEDED", **more):
    timestamps = {"started_at": at(start_time), "ended_at": at(start_time)}
    return {
        "run_id": f"run-{next(_id_counter)}",
        "source": source,
        "status": status,
        **timestamps | more,
    }


def account(account_id, segments=(), stages=(), opened="2025-01-15", **more):
    return {
        "account_id": account_id,
        "customer_key": f"owner-{account_id}",
        "origination_date": day(opened),
        "original_amount_aed": Decimal(1000),
        "currency": "AED",
        "status": "active",
        "segments": [
            {
                "segment_id": segment_id,
                "effective_from": day(start),
                "effective_to": day(end),
            }
            for segment_id, start, end in segments
        ],
        "stage_events": [
            {
                "stage_event_id": next(_id_counter),
                "as_of_date": day(when),
                "new_stage": stage,
                "reason_code": "test",
                "decided_by": "manual",
            }
            for when, stage in stages
        ],
        **more,
    }


def exposure(
    account_id, when="2025-12-31", days_past_due=0, principal=1000, undrawn=200
):
    return {
        "exposure_id": next(_id_counter),
        "account_id": account_id,
        "as_of_date": day(when),
        "outstanding_principal": Decimal(principal),
        "accrued_profit": Decimal(50),
        "undrawn_commitment": Decimal(undrawn),
        "ccf": Decimal("0.5"),
        "days_past_due": days_past_due,
        "created_at": at(when),
    }


def reference_entry(kind, start="2020-01-01", end=None, **fields):
    dates = {"effective_from": day(start), "effective_to": day(end)}
    return {"entry_id": next(_id_counter), "kind": kind, **dates, kind: fields or None}


def cap(product_id, count_cap, exposure_cap, per_decision_max, **dates):
    return reference_entry(
        "cap",
        product_id=product_id,
        policy_code="degraded_no_bureau",
        daily_count_cap=count_cap,
        daily_exposure_cap_aed=Decimal(exposure_cap),
        per_decision_max_aed=Decimal(per_decision_max),
        **dates,
    )


def product(product_id, **more):
    defaults = {
        "product_type": "bnpl",
        "sharia_contract": "murabaha",
        "late_fee_treatment": "none",
    }
    return reference_entry("product", product_id=product_id, **defaults | more)


def pd_entry(segment, stage, value, horizon=12, **dates):
    fields = {
        "segment_id": segment,
        "stage": stage,
        "horizon_months": horizon,
        "basis": "PIT",
    }
    return reference_entry("pd", pd_value=Decimal(value), **fields, **dates)


def lgd_entry(segment, value):
    return reference_entry(
        "lgd", segment_id=segment, basis="PIT", lgd_value=Decimal(value)
    )


def scenario(name, weight, segment, pd_multiplier="1", lgd_multiplier="1"):
    multipliers = {
        "pd_multiplier": Decimal(pd_multiplier),
        "lgd_multiplier": Decimal(lgd_multiplier),
    }
    return [
        reference_entry("macro_scenario", scenario_id=name, weight=Decimal(weight)),
        reference_entry(
            "macro_overlay", scenario_id=name, segment_id=segment, **multipliers
        ),
    ]


def dq_rule_entry(rule_id, layer="mart", severity="MUST_PASS", **fields):
    return reference_entry(
        "dq_rule",
        rule_id=rule_id,
        layer=layer,
        severity=severity,
        enabled=True,
        **fields,
    )

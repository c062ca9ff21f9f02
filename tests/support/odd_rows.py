"""Edge-case input rows for the jobs. The malformed and malicious payloads are synthetic."""

import json
import random

import pyarrow.parquet as pq

from lendlake.plans.ingest.profiles import HEADER
from lendlake.sources.schemas import INPUT_SCHEMAS
from tests.support import rows as r
from tests.support.rows import at, day, make_national_id, make_uuid

OPTIONAL_COLUMNS = {
    "bronze_objects": "external_id schema_source schema_version provider_name signature",
    "ingestion_runs": "ended_at trigger_type objects",
    "source_profiles": "full_name dob phone_e164 email_norm emirates_id kyc_status updated_at",
    "known_customers": "emirates_id internal_uuid phone_e164 email_norm full_name_norm dob merges",
    "identity_observations": "emirates_id internal_uuid phone email full_name dob",
    "decisions": "product_id requested_amount decision_policy policy_code customer_key dq_run_id",
    "warehouse_decisions": "requested_amount customer_key loaded_at",
    "decision_snapshots": "customer_key schema_version model_rule_version artifacts",
    "dq_runs": "run_scope publish_layer results reconciliations anomalies",
    "credit_accounts": "decision_id product_id term_months segments stage_events",
}

EDGE_CASE_TEXTS = [
    'comma, "quote" and \\ backslash',
    "line\nfeed",
    "carriage\rreturn and\r\nboth",
    "  padded\t",
    '"',
    '""',
    "#hash",
    "null",
    "\u0645\u0631\u064a\u0645 \U0001f600",
    "",
]

STRICT_SCHEMA = {
    "type": "object",
    "required": ["id", "a.b"],
    "properties": {
        "id": {"type": "integer", "minimum": 1, "maximum": 9},
        "a.b": {"const": {"x": [1, None]}},
        "it's": {"type": "string", "minLength": 2, "pattern": "^[a-z$]+$"},
        "mode": {"enum": [1, "one", None, True]},
        "grid": {"type": "array", "items": {"items": {"type": ["number", "null"]}}},
        "tags": {
            "additionalProperties": {"type": "boolean"},
            "properties": {"note": {}},
        },
    },
    "additionalProperties": False,
}


def _bureau_files():
    first_id = make_national_id(1)
    second_id = make_national_id(2)
    repeated_children = (
        f"<Subject><EmiratesId>\n {second_id}\u00a0</EmiratesId><EmiratesId>ignored</EmiratesId>"
        "<BureauScore>+7</BureauScore><BureauScore>8</BureauScore>"
        "<Delinquencies><B>1</B><A/><B> 2=3 </B><B-1>x</B-1></Delinquencies>"
        f"<Delinquencies><Late>9</Late></Delinquencies><More>{r.subject('nested')}</More></Subject>"
    )
    scores = [
        "2147483647",
        "2147483648",
        "-0",
        "1_000",
        "\u0667",
        "7.0",
        "",
        "0" * 30 + "5",
    ]
    return [
        r.bureau_file(
            "ODD-1", r.subject(first_id, 1), r.subject(first_id, 2), repeated_children
        ),
        r.bureau_file(
            "ODD-2", r.subject(first_id, 3), report_ts="2025-06-25 14:00:00+04"
        ),
        r.bureau_file("ODD-2", r.subject(first_id, 4), report_ts="2025-06-25T10:00:00"),
        r.bureau_file(
            "ODD-3", *(r.subject(f"id &amp; {n}", s) for n, s in enumerate(scores))
        ),
        r.bureau_file(
            "", r.subject("<![CDATA[a<b]]>"), r.subject(first_id), report_ts=""
        ),
        r.bureau_file(
            "ODD-4",
            r.subject(first_id, flags="<Fresh/>"),
            report_ts="2025-02-30T00:00:00Z",
        ),
        r.bureau_file("ODD-5", r.subject(first_id), report_ts="2025-06-25"),
        r.bureau_file(
            "ODD-6",
            r.subject(first_id),
            report_ts="2025-06-27T00:00:00.1234567Z",
            when="2025-06-27",
        ),
        r.bronze_object("aecb", ""),
        r.bronze_object("aecb", "<AECBReport/><AECBReport/>"),
        r.bronze_object(
            "aecb", '<?xml version="1.0" encoding="nonsense"?><AECBReport/>'
        ),
    ]


def _fraud_objects():
    strict_tags = {"schema_source": "strict", "schema_version": "7"}
    return [
        r.fraud_request("odd-1", body={"phone": 5, "email": " Odd@Mail.example "}),
        r.fraud_request("odd-1"),
        r.fraud_response("odd-1", "2025-06-25 10:00:03", {"score": 1}),
        r.fraud_response(
            "odd-1", "2025-06-25 10:00:03", {"score": None, "reason_codes": ["a", None]}
        ),
        r.fraud_request("odd-2", "2025-06-25 23:59:59.5"),
        r.fraud_response(
            "odd-2", "2025-06-26 00:00:02.500001", '\n{"score": 1e2, "risk_band": 3} '
        ),
        r.fraud_request(
            "odd-3", body={"phone": "+999 (5) 55-55-55", "email": "odd@mail.example"}
        ),
        r.fraud_response(
            "odd-3", "2025-06-25 09:00", {"score": True, "reason_codes": [["a"]]}
        ),
        r.fraud_response("odd-3", body='{"score": 5} trailing'),
        r.fraud_response("odd-3", body='{"score": 5},{"score": 6}'),
        r.fraud_response("odd-3", body='{"score": 5}]'),
        r.fraud_response("odd-3", body="null"),
        r.fraud_request(
            None,
            body={"id": 2.0, "a.b": {"x": [1.0, None]}, "mode": 1.0},
            **strict_tags,
        ),
        r.fraud_request(
            None,
            body={"id": 0.5, "it's": "a", "mode": "1", "x": 1, "y": 2},
            **strict_tags,
        ),
        r.fraud_request(
            None,
            body={"id": True, "a.b": None, "it's": "ab\n", "mode": False},
            **strict_tags,
        ),
        r.fraud_request(
            None,
            body={"grid": [[1, "2"], 3, [{}]], "tags": {"note": 1, "b": 0}},
            **strict_tags,
        ),
        r.fraud_request(None, body="[1]", **strict_tags),
        r.fraud_request(None, schema_source="unreadable"),
        r.fraud_request(None, schema_version=""),
    ]


def _webhooks():
    payload = json.dumps({"event_id": "odd-signed"})
    return [
        r.screening(
            "odd-a",
            "  \u00d6dd\u2003STRA\u00dfE ",
            screening_ts="2025-06-20 10:00:00+04",
        ),
        r.screening(
            "odd-a",
            "Someone Else",
            status="MATCH",
            ts="2025-06-19T00:00:00",
            screening_ts="",
        ),
        r.screening(
            "odd-a", when="2025-06-26 10:00", screening_ts="2025-06-25T24:00:00Z"
        ),
        r.screening("odd-b", dob="1990-02-30"),
        r.screening(
            "odd-c",
            17,
            19900101,
            status=3,
            match_details={"z": 1.50, "\u00e9": [], "A": None},
        ),
        r.webhook({"event_id": 0, "id": -7, "subject": [], "match_details": ["x"]}),
        r.webhook({"event_id": True, "id": 2.5}),
        r.webhook({"event_id": "", "id": None}),
        r.webhook(payload, signature=f" {r.sign(payload)}\n"),
        r.webhook(payload, signature=r.sign(payload).upper()),
        r.webhook(payload + " {}"),
        r.webhook("[]"),
        r.webhook(""),
    ]


def _profile_files():
    header = ",".join(HEADER)
    line = f"{make_uuid(40)},Plain,,,,,,2025-06-01T00:00:00Z"
    return [
        r.profile_file(
            "2025-06-25",
            *(r.profile_line(20 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
            r.profile_line(1, kyc_status="verified"),
            r.profile_line(2, "first of a tie"),
            r.profile_line(2, "second of a tie", internal_uuid=make_uuid(2).upper()),
            r.profile_line(3, dob="1990-13-01"),
            r.profile_line(4, effective="soon"),
            r.profile_line(5, internal_uuid="", phone_e164="+9991112223\n"),
            r.profile_line(6, "x" * 100_000 + '"' * 5_000),
            [*r.profile_line(7), "one too many"],
            [],
        ),
        r.profile_file(
            "2025-06-26",
            [*r.profile_line(1, "Renamed"), "x"],
            header=[*HEADER, "extra"],
        ),
        r.profile_file("2025-06-28", r.profile_line(1, "Renamed")),
        r.profile_file("2025-06-10", r.profile_line(8), header=HEADER[::-1]),
        r.profile_file("someday", r.profile_line(9), when="2025-06-25 21:00"),
        r.bronze_object(
            "internal_profile", f"{header}\n{line}", external_id="2025-06-25"
        ),
        r.bronze_object(
            "internal_profile",
            f'{header}\r\n{make_uuid(41)},"cut\r\noff',
            external_id="2025-06-25",
        ),
        r.bronze_object("internal_profile", "", external_id="2025-06-11"),
    ]


def _customers():
    dob = day("1990-01-01")
    return [
        r.customer(
            "odd-main",
            emirates_id=make_national_id(1),
            internal_uuid=make_uuid(1),
            full_name_norm="odd strasse",
            dob=dob,
        ),
        r.customer(
            "odd-twin",
            emirates_id=make_national_id(1),
            full_name_norm="odd strasse",
            dob=dob,
        ),
        r.customer(
            "odd-contact", phone_e164="+9995555555", email_norm="odd@mail.example"
        ),
        r.customer("odd-uuid", internal_uuid=make_uuid(2)),
        r.customer("odd-empty-1", emirates_id="", phone_e164="+9996", email_norm=""),
        r.customer("odd-empty-2", emirates_id="", phone_e164="+9996", email_norm=""),
        r.customer("odd-a-tail", merges=[r.customer_merge("odd-ring-3")]),
        *(
            r.customer(
                f"odd-ring-{n}", merges=[r.customer_merge(f"odd-ring-{(n + 1) % 7}")]
            )
            for n in range(7)
        ),
        r.customer(
            "odd-fork",
            merges=[
                r.customer_merge("odd-uuid"),
                r.customer_merge("odd-main"),
                r.customer_merge("odd-fork", "2025-05-01"),
                r.customer_merge("nobody", "2025-06-01"),
            ],
        ),
    ]


def _observations():
    dob = day("1990-01-01")
    contact = {"phone": "+999 5555555", "email": "ODD@mail.example\u00a0"}
    identities = [
        {
            "emirates_id": make_national_id(1),
            "internal_uuid": make_uuid(2).upper(),
            **contact,
        },
        {"emirates_id": "new-1", "phone": "+1", "email": "b"},
        {"emirates_id": "new-2", "phone": "+1", "email": "b"},
        {"emirates_id": "new-2", **contact},
        {"emirates_id": "new-2"},
        {"emirates_id": "new-2", **contact},
        {"emirates_id": "", "phone": "+9996", "email": " \t"},
        {"emirates_id": "", "phone": "+9996", "email": " \t"},
        {"phone": "\uff0b\u0669\u0669\uff19+x", "email": "\u0130\u03a3@X"},
        {
            "phone": "none",
            "email": "alone@mail.example",
            "full_name": "\u0301 \u2028",
            "dob": dob,
        },
        {"full_name": "\uff2f\uff24\uff24\u3000Stra\u1e9ee", "dob": dob},
        {"source": "aml", "full_name": "Od Strase", "dob": dob},
        {"source": "aml", "full_name": "odd strass\U0001f600", "dob": dob},
        {"source": "aml", "full_name": "od strae", "dob": dob},
    ]
    return [
        r.observation(8_000_000 + n, **identity)
        for n, identity in enumerate(identities)
    ]


def _decisions():
    customer_ref = {"customer_key": "odd-main"}
    return [
        *(
            r.decision_without_bureau(f"odd-cap-{n}", "2025-06-25 10:00", amount)
            for n, amount in enumerate([3, 9, 4, 5, -2, 1, None, 0.01])
        ),
        r.decision_without_bureau("odd-closed", "2025-06-25 10:00", 0, "closed"),
        r.decision_without_bureau(
            "odd-1", "2025-06-25 10:00", 2, "instant", **customer_ref
        ),
        r.decision_without_bureau(
            "odd-2", "2025-06-25 10:00:00.000001", 500, "instant", **customer_ref
        ),
        r.decision_without_bureau(
            "odd-unscored", "2025-06-20 00:00", 1, **customer_ref
        ),
        r.decision("odd-3", product_type="voucher", **customer_ref),
        r.decision("odd-\U0001f600", "1969-12-31 23:59:59.999999"),
        r.decision("odd-\uff21", "1969-12-31 00:00"),
    ]


def _snapshots():
    non_canonical_json = '{"b": [1.0, 1.10, -0, 1E+2], "\\ud83d\\ude00": "\\u001F\\u007f\\/", "\uff21": "\\u00e9"}'
    return [
        r.snapshot(
            "odd-numbers",
            "odd-3",
            identity_summary=non_canonical_json,
            customer_key='["x"]\n',
        ),
        r.snapshot("odd-broken", "odd-3", inputs='{"fraud": {}} x'),
        r.snapshot("odd-scalar", "odd-3", inputs="7", dq_summary='{"failures": [1]}'),
        r.snapshot(
            "odd-text-score",
            "odd-1",
            inputs='{"fraud": {"score": "1"}}',
            schema_version="2",
        ),
        r.snapshot("odd-self", "odd-loops", supersedes_snapshot_id="odd-self"),
        r.snapshot("odd-loop-1", "odd-loops", supersedes_snapshot_id="odd-loop-2"),
        r.snapshot("odd-loop-2", "odd-loops", supersedes_snapshot_id="odd-loop-1"),
        r.snapshot("odd-loop-tail", "odd-loops", supersedes_snapshot_id="odd-loop-1"),
        r.snapshot("odd-orphan", "odd-loops", supersedes_snapshot_id="gone"),
    ]


def _catalogue():
    def build_schema_entry(source, json_schema):
        return r.reference_entry(
            "feed_schema",
            source=source,
            version="7.1",
            status="active",
            json_schema=json_schema,
        )

    return [
        r.cap("tiny", 4, 8, 6),
        r.cap("tiny", 0, 0, 0, start="2021-01-01", end="2025-06-25"),
        r.cap("closed", 0, 0, 0),
        r.product("instant", bureau_fresh_days=0, max_exposure_aed=100),
        r.pd_entry("odd", "S1", "0.02"),
        r.pd_entry("odd", "S1", "0.9", horizon=60),
        r.pd_entry("odd", "S2", "0.3", horizon=60),
        r.pd_entry("odd", "S2", "0.1", start="2025-01-01"),
        r.lgd_entry("odd", "0.4"),
        *r.scenario("weightless", "0", "odd"),
        build_schema_entry("strict", json.dumps(STRICT_SCHEMA)),
        build_schema_entry("unreadable", "{"),
        r.dq_rule_entry(
            "odd_braces", sql_check="select '{a}', 1, 1 from decisions limit 2 -- note"
        ),
        r.dq_rule_entry(
            "odd_cte",
            sql_metric="with d as (select 1 x from Decisions) select max(x) from d;",
        ),
        r.dq_rule_entry("odd_write", "silver", sql_check="drop table decisions"),
        *(
            r.reference_entry(kind)
            for kind in ("cap", "product", "pd", "feed_schema", "dq_rule")
        ),
    ]


def build_edge_case_rows():
    segments = [("odd", "2025-01-01", None), ("lapsed", "2025-02-01", "2025-12-31")]
    return {
        "bronze_objects": [
            *_bureau_files(),
            *_fraud_objects(),
            *_webhooks(),
            *_profile_files(),
        ],
        "ingestion_runs": [
            r.ingestion_run("aecb", "2024-12-20 01:00"),
            r.ingestion_run("aecb", "2025-01-10 02:00"),
            r.ingestion_run("internal_profile", "2025-06-30 20:00"),
            r.ingestion_run("silent", "2025-06-01", "FAILED"),
            *(r.ingestion_run("twice", "2025-06-01") for _ in range(2)),
        ],
        "source_profiles": [
            {
                "internal_uuid": make_uuid(n),
                "full_name": text,
                "dob": day("1500-03-01"),
                "created_at": at("2025-01-01 00:00:00.000001"),
                "erasure_requested_at": at("2025-06-30 18:00") if n % 2 else None,
            }
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "known_customers": _customers(),
        "identity_observations": _observations(),
        "decisions": _decisions(),
        "warehouse_decisions": [r.decision("odd-only-copied")] * 2 + _decisions()[-2:],
        "decision_snapshots": _snapshots(),
        "dq_runs": [
            r.quality_run(
                "odd-tie-1", "2025-06-25 10:00", r.rule_result("odd_cte", True, "WARN")
            ),
            r.quality_run(
                "odd-tie-2",
                "2025-06-25 10:00",
                r.rule_result("odd_cte", True, "WARN"),
                r.rule_result("odd_cte", False, "WARN"),
            ),
            r.quality_run("odd-future", "2025-07-01 00:00", publish_layer="silver"),
        ],
        "credit_accounts": [
            r.account("odd-a", segments, [("2025-03-01", "S1"), ("2025-03-01", "S2")]),
            r.account("odd-b", segments, [("2025-03-01", "S1"), ("2026-01-31", "S3")]),
            r.account("odd-early", opened="2025-12-01", decision_id="odd-loops"),
            r.account("odd-next-year", opened="2026-01-01"),
        ],
        "exposures": [
            *(
                r.exposure(account_id, as_of_date)
                for account_id in ("odd-a", "odd-b")
                for as_of_date in ("2025-11-30", "2025-12-31")
            ),
            r.exposure("odd-early", "2025-10-31", 90),
            r.exposure("odd-unknown"),
        ],
        "reference_entries": _catalogue(),
    }


def write_dirty_tables(source_dir, output_dir):
    rng = random.Random(7)
    edge_case_rows = build_edge_case_rows()
    tables = {}
    for table in INPUT_SCHEMAS:
        rows = pq.read_table(source_dir / f"{table}.parquet").to_pylist()
        for row in rows:
            for column in OPTIONAL_COLUMNS.get(table, "").split():
                if rng.random() < 0.02:
                    row[column] = None
        tables[table] = rows + edge_case_rows.get(table, [])
        rng.shuffle(tables[table])
    return r.write_tables(output_dir, **tables)

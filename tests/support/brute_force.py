"""Pure-Python reference implementations of non-SQL jobs. They share no code with the jobs."""

import csv
import hashlib
import io
import json
import operator
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb

VERSIONS = {}

PROFILE_COLUMNS = "internal_uuid full_name dob phone_e164 email_norm emirates_id kyc_status effective_ts".split()
MATCH_RULES = [
    ("emirates_id_exact", 1.0, ["emirates_id"]),
    ("internal_uuid_exact", 1.0, ["internal_uuid"]),
    ("phone_email_exact", 0.85, ["phone_e164", "email_norm"]),
    ("name_dob_exact_norm", 0.65, ["full_name_norm", "dob"]),
]
NOT_JSON = object()


def version(function):
    VERSIONS[function.__name__] = function
    return function


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def parse_json(text, **hooks):
    try:
        return json.loads(text, **hooks)
    except ValueError:
        return NOT_JSON


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)?", text or ""
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def arrivals(data, *sources):
    rows = [
        row
        for row in data.rows("bronze_objects")
        if not sources or row["source"] in sources
    ]
    return sorted(rows, key=lambda row: (row["received_at"], row["object_id"]))


def entries(data, kind, as_of=None):
    """Return reference entries of a kind, latest last, optionally only those valid on ``as_of``."""
    sorted_entries = sorted(
        data.rows("reference_entries"),
        key=lambda e: (e["effective_from"], e["entry_id"]),
    )
    return [
        entry[kind]
        for entry in sorted_entries
        if entry["kind"] == kind and entry[kind]
        if as_of is None
        or entry["effective_from"] <= as_of < (entry["effective_to"] or date.max)
    ]


def parse_bureau_document(raw):
    """Return the XML root and each subject's (ID, score text, flags), or (None, []) if malformed."""

    def get_children(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    def find_child(node, tag):
        return next(
            (child for child in get_children(node) if child.tagName == tag), None
        )

    def get_text(node):
        return (
            "".join(getattr(part, "data", "") for part in node.childNodes).strip()
            if node
            else ""
        )

    try:
        root = minidom.parseString(raw["body"]).documentElement
    except (ExpatError, LookupError):
        return None, []
    subjects = []
    for node in root.getElementsByTagName("Subject"):
        flags_node = find_child(node, "Delinquencies")
        flags = (
            {f.tagName: get_text(f) for f in get_children(flags_node)}
            if flags_node
            else {}
        )
        subjects.append(
            (
                get_text(find_child(node, "EmiratesId")),
                get_text(find_child(node, "BureauScore")),
                flags,
            )
        )
    return root, subjects


def parse_valid_bureau_document(raw):
    root, subjects = parse_bureau_document(raw)
    if (
        root
        and root.getAttribute("reportTs")
        and not parse_timestamp(root.getAttribute("reportTs"))
    ):
        return None, []
    return root, subjects


@version
def bureau_xml_ingest(data):
    reports = {}
    for raw in arrivals(data, "aecb"):
        root, subjects = parse_valid_bureau_document(raw)
        for emirates_id, score, flags in subjects:
            batch_id = root.getAttribute("batchId") or "UNKNOWN"
            is_int = (
                re.fullmatch("[+-]?[0-9]+", score) and -(2**31) <= int(score) < 2**31
            )
            if emirates_id:
                reports[emirates_id, batch_id] = {
                    "emirates_id": emirates_id,
                    "bureau_batch_id": batch_id,
                    "report_ts": parse_timestamp(root.getAttribute("reportTs")),
                    "bureau_score": int(score) if is_int else None,
                    "delinquency_flags": sorted(map("=".join, flags.items())),
                    "raw_object_id": raw["object_id"],
                }
    return reports.values()


@version
def bureau_file_quality(data):
    for raw in arrivals(data, "aecb"):
        root, subjects = parse_valid_bureau_document(raw)
        parsed_count = sum(1 for emirates_id, _, _ in subjects if emirates_id)
        has_batch_id = bool(root and root.getAttribute("batchId"))
        yield {
            "object_id": raw["object_id"],
            "readable": root is not None,
            "subjects": len(subjects),
            "parsed_rows": parsed_count,
            "parse_rate": parsed_count / len(subjects) if subjects else None,
            "has_batch_id": has_batch_id,
            "passed": has_batch_id and parsed_count * 1000 >= len(subjects) * 999,
        }


@version
def stream_bureau_arrivals(data):
    files_by_emirates_id = defaultdict(list)
    for raw in arrivals(data, "aecb"):
        for emirates_id, _, _ in parse_valid_bureau_document(raw)[1]:
            files_by_emirates_id[emirates_id].append(raw)
    ids = {
        row["customer_key"]: row["emirates_id"] or None
        for row in data.rows("known_customers")
    }
    for row in data.rows("decisions"):
        if (row["decision_status"], row["policy_code"]) == (
            "approved",
            "degraded_no_bureau",
        ):
            files_in_window = (
                raw
                for raw in files_by_emirates_id[ids.get(row["customer_key"])]
                if timedelta(0)
                < raw["received_at"] - row["requested_at"]
                <= timedelta(days=7)
            )
            trigger = next(files_in_window, {})
            yield {
                "decision_id": row["decision_id"],
                "state": "triggered" if trigger else "unmatched",
                "trigger_object_id": trigger.get("object_id"),
                "arrived_at": trigger.get("received_at"),
            }


def parse_complete_csv_records(raw):
    header, *records = list(csv.reader(io.StringIO(raw["body"], newline=""))) or [[]]
    return [
        {
            column: field or None
            for column, field in zip(PROFILE_COLUMNS, record, strict=False)
        }
        for record in records
        if header[:8] == PROFILE_COLUMNS and len(record) == len(header)
    ]


def get_latest_profiles(files):
    profiles = {}
    for raw in files:
        for record in parse_complete_csv_records(raw):
            uuid = (record["internal_uuid"] or "").lower()
            effective_ts = parse_timestamp(record["effective_ts"])
            dob = parse_date(record["dob"])
            is_uuid = re.fullmatch(
                "-".join(f"[0-9a-f]{{{n}}}" for n in (8, 4, 4, 4, 12)), uuid
            )
            if not is_uuid or not effective_ts or (record["dob"] and not dob):
                continue
            if uuid not in profiles or effective_ts >= profiles[uuid]["effective_ts"]:
                parsed_fields = {
                    "internal_uuid": uuid,
                    "dob": dob,
                    "effective_ts": effective_ts,
                }
                profiles[uuid] = (
                    record | parsed_fields | {"raw_object_id": raw["object_id"]}
                )
    return profiles


def exports_by_date(data):
    exports = defaultdict(list)
    for raw in arrivals(data, "internal_profile"):
        if snapshot_date := parse_date(raw["external_id"]):
            exports[snapshot_date].append(raw)
    return sorted(exports.items())


@version
def profile_load(data):
    return get_latest_profiles(arrivals(data, "internal_profile")).values()


@version
def profile_export_changes(data):
    prev = {}
    for snapshot_date, files in exports_by_date(data):
        if not (curr := get_latest_profiles(files)):
            continue
        for uuid in prev.keys() | curr.keys():
            change = (
                "insert"
                if uuid not in prev
                else "delete" if uuid not in curr else "update"
            )
            changed_columns = sorted(
                column
                for column in PROFILE_COLUMNS[1:-1]
                if change == "update" and prev[uuid][column] != curr[uuid][column]
            )
            if changed_columns or change != "update":
                row_key = {"snapshot_date": snapshot_date, "internal_uuid": uuid}
                yield row_key | {"change": change, "changed_columns": changed_columns}
        prev = curr


@version
def profile_snapshot_quality(data):
    def count_malformed(records, column, pattern):
        return sum(
            1
            for r in records
            if r[column] and not re.fullmatch(pattern, r[column], re.ASCII)
        )

    row_counts = {}
    for day, files in exports_by_date(data):
        records = [
            record for raw in files for record in parse_complete_csv_records(raw)
        ]
        uuid_counts = Counter(
            (record["internal_uuid"] or "").lower() for record in records
        )
        violation_counts = {
            "null_uuids": uuid_counts.pop("", 0),
            "repeated_uuids": sum(count > 1 for count in uuid_counts.values()),
            "bad_phones": count_malformed(records, "phone_e164", r"\+\d{6,15}"),
            "bad_ids": count_malformed(records, "emirates_id", r"\d{3}-\d{4}-\d{7}-\d"),
        }
        trailing_counts = [
            n for prior_day, n in row_counts.items() if (day - prior_day).days <= 7
        ]
        median = float(statistics.median(trailing_counts)) if trailing_counts else None
        row_counts[day] = len(records)
        yield {
            "snapshot_date": day,
            "records": len(records),
            **violation_counts,
            "must_pass": not any(violation_counts.values()),
            "median_records": median,
            "drifted": median is not None and abs(len(records) - median) * 5 > median,
        }


@version
def silver_backfill(data):
    jobs = {
        "aecb": "bureau_xml_ingest",
        "fraud": "fraud_score_ingest",
        "aml": "aml_reconcile",
        "internal_profile": "profile_load",
    }
    for ingest_date in (date(2025, 6, day) for day in range(21, 28)):
        batch = data.with_objects(f"received_at::DATE = '{ingest_date}'")
        for feed, job in jobs.items():
            if num_read := sum(
                r["source"].startswith(feed) for r in batch.rows("bronze_objects")
            ):
                counts = {"objects_read": num_read, "rows_parsed": len(batch.rows(job))}
                yield {
                    "feed": feed,
                    "ingest_date": ingest_date,
                    **counts,
                    "trigger_type": "backfill",
                }


def normalize_identity(
    emirates_id=None,
    internal_uuid=None,
    phone=None,
    email=None,
    full_name=None,
    dob=None,
):
    decomposed_name = unicodedata.normalize("NFKD", full_name or "").casefold()
    keys = {
        "emirates_id": emirates_id or None,
        "internal_uuid": (internal_uuid or "").lower() or None,
        "phone_e164": "".join(c for c in phone or "" if c.isdecimal() or c == "+")
        or None,
        "full_name_norm": " ".join(
            "".join(c for c in decomposed_name if not unicodedata.combining(c)).split()
        )
        or None,
    }
    secondary_keys = {
        "email_norm": email.strip().lower() if email else None,
        "dob": dob,
    }
    return keys | secondary_keys | {"has_identifier": any(keys.values())}


@version
def identity_keys_normalize(data):
    get_fields = operator.itemgetter(
        "emirates_id", "internal_uuid", "phone", "email", "full_name", "dob"
    )
    for row in sorted(
        data.rows("identity_observations"), key=operator.itemgetter("observation_id")
    ):
        yield {
            "observation_id": row["observation_id"],
            **normalize_identity(*get_fields(row)),
        }


@version
def identity_observations_build(data):
    feeds = [
        ("aecb", "bureau_xml_ingest", "{emirates_id}|{bureau_batch_id}"),
        ("fraud", "fraud_score_ingest", "{decision_id}"),
        ("aml", "aml_reconcile", "{aml_event_id}"),
        ("internal", "profile_load", "{internal_uuid}"),
    ]
    columns = (
        "emirates_id",
        "internal_uuid",
        "phone_e164",
        "email_norm",
        "full_name",
        "dob",
    )
    for source, job, id_template in feeds:
        for row in data.rows(job):
            keys = normalize_identity(*map(row.get, columns))
            if keys.pop("has_identifier"):
                yield {
                    "source": source,
                    "source_record_id": id_template.format(**row),
                    **keys,
                }


def get_match_keys(record):
    return [
        (rule, confidence, *(record[column] for column in columns))
        for rule, confidence, columns in MATCH_RULES
        if all(record[column] for column in columns)
    ]


def get_rows_with_identifier(data):
    return [
        row for row in data.rows("identity_keys_normalize") if row["has_identifier"]
    ]


def by_seniority(data):
    return sorted(
        data.rows("known_customers"),
        key=operator.itemgetter("created_at", "customer_key"),
    )


@version
def identity_resolve(data):
    """Match observations to customers, omitting ``customer_key`` as new keys are arbitrary."""
    match_index = {}
    for customer in by_seniority(data):
        for key in get_match_keys(customer):
            match_index.setdefault(
                key, {"known_key": customer["customer_key"], "created_from": None}
            )
    for obs in get_rows_with_identifier(data):
        if matched_keys := [key for key in get_match_keys(obs) if key in match_index]:
            entity, (rule, confidence) = (
                match_index[matched_keys[0]],
                matched_keys[0][:2],
            )
        else:
            entity = {"known_key": None, "created_from": obs["observation_id"]}
            match_index.update(dict.fromkeys(get_match_keys(obs), entity))
            rule, confidence = "new_customer", 0.5
        match_details = {"match_rule": rule, "confidence": confidence}
        yield {"observation_id": obs["observation_id"], **entity, **match_details}


@version
def identity_components(data):
    obs_by_key, visited = defaultdict(list), set()
    for obs in get_rows_with_identifier(data):
        for key in get_match_keys(obs):
            obs_by_key[key].append(obs)
    for start in get_rows_with_identifier(data):
        component, stack = [], [start]
        while stack:
            obs = stack.pop()
            if obs["observation_id"] not in visited:
                visited.add(obs["observation_id"])
                component.append(obs)
                stack += [
                    node
                    for key in get_match_keys(obs)
                    for node in obs_by_key.pop(key, [])
                ]
        summary = {
            "component_id": start["observation_id"],
            "component_size": len(component),
            "national_ids": len({obs["emirates_id"] for obs in component} - {None}),
        }
        yield from (
            {"observation_id": obs["observation_id"], **summary} for obs in component
        )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(costs[j] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return costs[-1]


@version
def identity_fuzzy_candidates(data):
    customers_by_dob = defaultdict(list)
    for customer in by_seniority(data):
        if customer["dob"] and customer["full_name_norm"] is not None:
            customers_by_dob[customer["dob"]].append(customer)
    for obs in data.rows("identity_observations"):
        name = normalize_identity(full_name=obs["full_name"])["full_name_norm"]
        if obs["source"] != "aml" or not name:
            continue
        candidates = [
            (edit_distance(name, c["full_name_norm"]), c)
            for c in customers_by_dob[obs["dob"]]
        ]
        matches = sorted(
            (pair for pair in candidates if pair[0] <= 2), key=operator.itemgetter(0)
        )
        for rank, (distance, customer) in enumerate(
            matches if matches and matches[0][0] else [], 1
        ):
            pair = {
                "observation_id": obs["observation_id"],
                "customer_key": customer["customer_key"],
            }
            yield pair | {"distance": distance, "candidate_rank": rank}


def traverse_parents(start, parents):
    """Follow parent links from ``start``; return the distinct nodes visited and any cycle found."""
    path = [start]
    while path[-1] in parents:
        if (parent := parents[path[-1]]) in path:
            return path, path[path.index(parent) :]
        path.append(parent)
    return path, []


@version
def customer_merge_closure(data):
    keys = {row["customer_key"] for row in data.rows("known_customers")}
    successors = {}
    for row in data.rows("known_customers"):
        events = [
            (-event["decided_at"].timestamp(), event["to_customer_key"])
            for event in row["merges"] or []
            if event["to_customer_key"] in keys
            and event["to_customer_key"] != row["customer_key"]
        ]
        if events:
            successors[row["customer_key"]] = min(events)[1]
    for key in keys:
        path, cycle = traverse_parents(key, successors)
        surviving_key = min(cycle, default=path[-1])
        path_info = {"hops": path.index(surviving_key), "cyclic": bool(cycle)}
        yield {"customer_key": key, "surviving_key": surviving_key, **path_info}


@version
def snapshot_chain_heads(data):
    rows = sorted(
        data.rows("decision_snapshots"),
        key=operator.itemgetter("snapshot_ts", "snapshot_id"),
    )
    supersedes = {row["snapshot_id"]: row["supersedes_snapshot_id"] for row in rows}
    parents = {
        child: parent for child, parent in supersedes.items() if parent in supersedes
    }
    heads = supersedes.keys() - set(parents.values())
    current_by_decision = {
        row["decision_id"]: row["snapshot_id"]
        for row in rows
        if row["snapshot_id"] in heads
    }
    for row in rows:
        path, cycle = traverse_parents(row["snapshot_id"], parents)
        yield {
            "snapshot_id": row["snapshot_id"],
            "decision_id": row["decision_id"],
            "root_snapshot_id": None if cycle else path[-1],
            "depth": None if cycle else len(path) - 1,
            "is_head": row["snapshot_id"] in heads,
            "is_current": current_by_decision.get(row["decision_id"])
            == row["snapshot_id"],
        }


def snapshot_payload(row, **hooks):
    string_columns = (
        "snapshot_id",
        "decision_id",
        "customer_key",
        "model_rule_version",
        "supersedes_snapshot_id",
    )
    payload = {name: row[name] for name in string_columns}
    payload |= {
        n: parse_json(row[n], **hooks)
        for n in ("identity_summary", "inputs", "dq_summary")
    }
    if row["schema_version"] is not None:
        payload["schema_version"] = row["schema_version"]
    return NOT_JSON if NOT_JSON in payload.values() else payload


@version
def snapshot_replay_verify(data):
    latest_hashes = {raw["object_key"]: sha256(raw["body"]) for raw in arrivals(data)}
    tag_number = "<number>{}</number>".format
    for row in data.rows("decision_snapshots"):
        payload = snapshot_payload(row, parse_int=tag_number, parse_float=tag_number)
        digest = None
        if payload is not NOT_JSON:
            text = json.dumps(
                payload, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
            digest = sha256(re.sub('"<number>|</number>"', "", text))
        hashes = [
            (latest_hashes.get(a["object_key"]), a["sha256_hex"])
            for a in row["artifacts"] or []
        ]
        yield {
            "snapshot_id": row["snapshot_id"],
            "decision_id": row["decision_id"],
            "recomputed_hash": digest,
            "hash_matches": digest == row["sha256_hex"],
            "artifacts_total": len(hashes),
            "artifacts_missing": sum(actual is None for actual, _ in hashes),
            "artifacts_changed": sum(
                actual not in (None, stored) for actual, stored in hashes
            ),
            "verified": digest == row["sha256_hex"]
            and all(actual == stored for actual, stored in hashes),
        }


def schema_violations(value, schema, path=""):
    """Yield ``(path, keyword, property)`` for each JSON Schema violation."""
    type_map = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    value_types = {type_map.get(type(value), "number")}
    if "number" in value_types and value == int(value):
        value_types.add("integer")
    types = schema.get("type", list(value_types))

    def matches_any(options):
        return any(
            value == o and isinstance(value, bool) == isinstance(o, bool)
            for o in options
        )

    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", {})
    failures = {
        "type": not value_types & set([types] if isinstance(types, str) else types),
        "enum": not matches_any(schema.get("enum", [value])),
        "const": not matches_any([schema.get("const", value)]),
        "minLength": "string" in value_types
        and len(value) < schema.get("minLength", 0),
        "pattern": "string" in value_types
        and not re.search(re.sub(r"\$$", r"\\Z", schema.get("pattern", "")), value),
        "minimum": "number" in value_types and value < schema.get("minimum", value),
        "maximum": "number" in value_types and value > schema.get("maximum", value),
        "additionalProperties": "object" in value_types
        and additional is False
        and value.keys() - properties.keys(),
    }
    yield from (
        (path or "/", keyword, "") for keyword, failed in failures.items() if failed
    )
    if "object" in value_types:
        yield from (
            (path or "/", "required", n)
            for n in schema.get("required", [])
            if n not in value
        )
        for name, member in value.items():
            subschema = properties.get(
                name, additional if isinstance(additional, dict) else {}
            )
            yield from schema_violations(member, subschema, f"{path}/{name}")
    if "array" in value_types:
        for index, element in enumerate(value):
            yield from schema_violations(
                element, schema.get("items", {}), f"{path}/{index}"
            )


def schemas_by_major(data):
    return {
        (entry["source"], entry["version"].split(".")[0]): parse_json(
            entry["json_schema"]
        )
        for entry in entries(data, "feed_schema")
    }


def violation_rows(key, value, schema):
    if not isinstance(schema, dict):
        errors = [("/", "no_schema", "")]
    else:
        errors = (
            [("/", "not_json", "")]
            if value is NOT_JSON
            else schema_violations(value, schema)
        )
    return [
        key | dict(zip(("path", "keyword", "property"), err, strict=True))
        for err in errors
    ]


@version
def payload_contract_violations(data):
    schemas = schemas_by_major(data)
    for raw in arrivals(data, "fraud_req", "fraud_res", "aml"):
        key = {"object_id": raw["object_id"]}
        if raw["schema_source"] and raw["schema_version"]:
            schema = schemas.get(
                (raw["schema_source"], raw["schema_version"].split(".")[0])
            )
            yield from violation_rows(key, parse_json(raw["body"]), schema)
        else:
            yield key | {"path": "/", "keyword": "untagged", "property": ""}


@version
def snapshot_contract_violations(data):
    schemas = schemas_by_major(data)
    for row in data.rows("decision_snapshots"):
        major = (
            "1"
            if row["schema_version"] is None
            else row["schema_version"].split(".")[0]
        )
        schema = schemas.get(("decision_input_snapshot", major))
        yield from violation_rows(
            {"snapshot_id": row["snapshot_id"]}, snapshot_payload(row), schema
        )


@version
def row_contract_validation(data):
    active_schemas = {
        e["source"]: e["json_schema"]
        for e in entries(data, "feed_schema")
        if e["status"] == "active"
    }
    for source, job, id_template in [
        ("aecb", "bureau_xml_ingest", "{emirates_id}|{bureau_batch_id}"),
        ("internal_profile", "profile_load", "{internal_uuid}"),
    ]:
        for row in data.rows(job):
            record = json.loads(json.dumps(row, default=str))
            del record["raw_object_id"]
            if source == "aecb":
                record["delinquency_flags"] = dict(
                    f.split("=", 1) for f in row["delinquency_flags"]
                )
            errors = schema_violations(record, json.loads(active_schemas[source]))
            if violations := sorted(
                {f"{path}:{keyword}" for path, keyword, _ in errors}
            ):
                yield {
                    "source": source,
                    "record_id": id_template.format(**row),
                    "violations": violations,
                }


@version
def schema_drift_keys(data):
    feeds = {
        "fraud_request": "fraud_req",
        "fraud_response": "fraud_res",
        "aml_webhook": "aml",
    }
    known_fields = {("aecb", "Dpd30Plus"), ("aecb", "Dpd60Plus")}
    occurrences = defaultdict(list)
    for entry in entries(data, "feed_schema"):
        if entry["source"] in feeds:
            known_fields |= {
                (feeds[entry["source"]], n)
                for n in json.loads(entry["json_schema"])["properties"]
            }
    for raw in arrivals(data, "aecb", *feeds.values()):
        if raw["source"] == "aecb":
            field_names = {
                name for _, _, flags in parse_bureau_document(raw)[1] for name in flags
            }
        else:
            field_names = (
                body if isinstance(body := parse_json(raw["body"]), dict) else ()
            )
        for name in field_names:
            occurrences[raw["source"], name].append(raw["received_at"])
    for (source, name), times in occurrences.items():
        if (source, name) not in known_fields:
            stats = {
                "objects": len(times),
                "first_seen": times[0],
                "last_seen": times[-1],
            }
            yield {"source": source, "field": name, **stats}


def build_cap_allocator(data):
    """Return a stateful function mapping a request to (policy, reason). Call it in arrival order."""
    allocations = defaultdict(list)

    def allocate(row):
        day = row["requested_at"].date()
        amount = max(row["requested_amount"] or 0, 0)
        caps = {
            (cap["product_id"], cap["policy_code"]): cap
            for cap in entries(data, "cap", day)
        }
        cap = caps.get((row["product_id"], "degraded_no_bureau"))
        allocated = allocations[day, row["product_id"]]
        if cap is None:
            return "blocked", "no_degraded_cap_configured"
        breaches = {
            "exceeds_per_decision_max": amount > cap["per_decision_max_aed"],
            "daily_count_cap_exhausted": len(allocated) >= cap["daily_count_cap"],
            "daily_exposure_cap_exhausted": sum(allocated) + amount
            > cap["daily_exposure_cap_aed"],
        }
        if not any(breaches.values()):
            allocated.append(amount)
        return "degraded_no_bureau", next(
            filter(breaches.get, breaches), "within_degraded_caps"
        )

    return allocate


@version
def decision_policy_derive(data):
    availability = {
        row["decision_id"]: row for row in data.rows("decision_input_availability")
    }
    allocate = build_cap_allocator(data)
    for row in sorted(
        data.rows("decisions"), key=operator.itemgetter("requested_at", "decision_id")
    ):
        flags = availability[row["decision_id"]]
        no_bureau_product_type = None if flags["bureau_fresh"] else row["product_type"]
        cases = [
            (not flags["aml_present"], ("blocked", "aml_missing")),
            (
                flags["bureau_fresh"] and flags["fraud_present"],
                ("full_inputs", "all_inputs_present"),
            ),
            (
                no_bureau_product_type in ("personal_finance", "card_alt"),
                ("required_bureau", "bureau_required_for_product"),
            ),
            (no_bureau_product_type == "bnpl", None),
            (
                not flags["fraud_present"],
                ("manual_review", "fraud_missing_requires_review"),
            ),
            (True, ("blocked", "fallback_block")),
        ]
        policy, reason = next(
            outcome for condition, outcome in cases if condition
        ) or allocate(row)
        yield {
            "decision_id": row["decision_id"],
            "policy_code": policy,
            "allowed": reason in ("all_inputs_present", "within_degraded_caps"),
            "reason": reason,
            "requires_reassessment": policy in ("degraded_no_bureau", "manual_review"),
        }


@version
def dq_run_and_publish(data):
    dimensions = (
        None,
        *"completeness uniqueness validity consistency timeliness referential".split(),
    )
    operators = {
        "eq": "eq",
        "ne": "ne",
        "lt": "lt",
        "lte": "le",
        "gt": "gt",
        "gte": "ge",
        None: "le",
    }

    def evaluate_rule(rule):
        check = rule["sql_check"]
        metric = rule["sql_metric"]
        well_formed = (
            rule["dimension"] in dimensions and rule["threshold_op"] in operators
        )
        if not (
            well_formed
            and rule["severity"] in ("MUST_PASS", "WARN")
            and bool(check) != bool(metric)
        ):
            return None, "invalid"
        try:
            rows = data.db.sql(f"FROM ({(check or metric).rstrip(';')}\n)").fetchall()
        except duckdb.Error:
            return None, "error"
        value = float(len(rows) if check else (rows and rows[0][0]) or 0)
        passed = getattr(operator, operators[rule["threshold_op"]])(
            value, rule["threshold_value"] or 0
        )
        return value, "passed" if passed else "failed"

    rules = {
        rule["rule_id"]: rule for rule in entries(data, "dq_rule", date(2025, 6, 30))
    }
    results = [
        (rule, *evaluate_rule(rule)) for rule in rules.values() if rule["enabled"]
    ]
    blocked_layers = {
        r["layer"]
        for r, _, outcome in results
        if r["severity"] == "MUST_PASS" and outcome != "passed"
    }
    for rule, value, outcome in results:
        rule_metadata = {name: rule[name] for name in ("rule_id", "layer", "severity")}
        yield rule_metadata | {
            "metric_value": value,
            "outcome": outcome,
            "published": rule["layer"] not in blocked_layers,
        }


@version
def degraded_eligibility_check(data):
    base_policies = {
        row["decision_id"]: row for row in data.rows("decision_policy_derive")
    }
    scores = {
        row["decision_id"]: row["score"] for row in data.rows("fraud_score_ingest")
    }
    screenings = defaultdict(list)
    allocate = build_cap_allocator(data)
    for s in data.rows("customer_screenings"):
        screenings[s["customer_key"]].append(
            (s["screening_ts"], s["aml_event_id"], s["status"])
        )
    for row in data.query("FROM decisions ORDER BY requested_at, decision_id"):
        policy = base_policies[row["decision_id"]]
        score = scores.get(row["decision_id"])
        if (
            policy["policy_code"] != "degraded_no_bureau"
            and "cap" not in policy["reason"]
        ):
            continue
        *_, status = max(
            s for s in screenings[row["customer_key"]] if s[0] <= row["requested_at"]
        )
        failures = {
            "aml_not_clear": status != "clear",
            "fraud_missing": score is None,
            "fraud_outside_threshold": not 0 <= (score or 0) <= 600,
        }
        rejection_reason = next(filter(failures.get, failures), None)
        yield {
            "decision_id": row["decision_id"],
            "aml_status": status,
            "fraud_score": score,
            "eligible": not rejection_reason,
            "reason": (reason := rejection_reason or allocate(row)[1]),
            "allowed": reason == "within_degraded_caps",
            "wrongly_admitted": policy["allowed"] and bool(rejection_reason),
        }


@version
def snapshot_input_parity(data):
    received_at = {
        row["object_id"]: row["received_at"] for row in data.rows("bronze_objects")
    }
    national_ids = {
        row["customer_key"]: row["emirates_id"] for row in data.rows("known_customers")
    }
    silver = {
        "aecb": {
            (r["emirates_id"], r["bureau_batch_id"]): r
            for r in data.rows("bureau_xml_ingest")
        },
        "aml": {row["aml_event_id"]: row for row in data.rows("aml_reconcile")},
        "internal_profile": {
            row["internal_uuid"]: row | {"updated_at": row["effective_ts"]}
            for row in data.rows("profile_load")
        },
    }
    for snapshot in data.rows("decision_snapshots"):
        inputs = parse_json(snapshot["inputs"])
        for source, payload in inputs.items() if isinstance(inputs, dict) else ():
            if source not in silver or not isinstance(payload, dict):
                continue
            get_string = {
                name: value for name, value in payload.items() if type(value) is str
            }.get
            get_number = {
                name: value
                for name, value in payload.items()
                if type(value) in (int, float)
            }.get
            key, field, getter, ts_field = {
                "aecb": (
                    (
                        national_ids.get(snapshot["customer_key"]),
                        get_string("bureau_batch_id"),
                    ),
                    *("bureau_score", get_number, "report_ts"),
                ),
                "aml": (
                    get_string("aml_event_id"),
                    "status",
                    get_string,
                    "screening_ts",
                ),
                "internal_profile": (
                    get_string("internal_uuid", "").lower(),
                    "kyc_status",
                    get_string,
                    "updated_at",
                ),
            }[source]
            verdict, mismatches = "missing_in_silver", []
            if row := silver[source].get(key):
                recorded = {
                    field: getter(field),
                    ts_field: parse_timestamp(get_string(ts_field)),
                }
                mismatches = sorted(
                    name for name, value in recorded.items() if value != row[name]
                )
                is_newer = received_at[row["raw_object_id"]] > snapshot["snapshot_ts"]
                verdict = (
                    ("updated_since" if is_newer else "differs")
                    if mismatches
                    else "agrees"
                )
            yield {
                "snapshot_id": snapshot["snapshot_id"],
                "source": source,
                "differing": mismatches,
                "verdict": verdict,
            }


@version
def schema_change_dry_run(data):
    rejected_ids = {
        row["object_id"] for row in data.rows("payload_contract_violations")
    }
    for raw in arrivals(data, "fraud_res"):
        if (body := parse_json(raw["body"])) is NOT_JSON:
            continue
        fields = body if isinstance(body, dict) else {}
        score = fields.get("score")
        codes = fields.get("reason_codes")
        codes = codes if isinstance(codes, list) else []
        is_valid_score = score is None or type(score) in (int, float) and score < 1000
        codes_path = "/properties/reason_codes"
        failures = {
            ("/", "/type"): not isinstance(body, dict),
            ("/", "/maxProperties"): len(fields) > 6,
            ("/score", "/properties/score/anyOf"): not is_valid_score,
            ("/risk_band", "/properties/risk_band/not"): fields.get("risk_band")
            == "block",
            ("/reason_codes", f"{codes_path}/maxItems"): len(codes) > 3,
            ("/reason_codes", f"{codes_path}/uniqueItems"): len(set(map(repr, codes)))
            < len(codes),
        }
        for index, code in enumerate(codes):
            too_long = isinstance(code, str) and len(code) > 13
            failures[f"/reason_codes/{index}", f"{codes_path}/items/maxLength"] = (
                too_long
            )
        for path, schema_path in filter(failures.get, failures):
            yield {
                "object_id": raw["object_id"],
                "path": path,
                "schema_path": schema_path,
                "newly_rejected": raw["object_id"] not in rejected_ids,
            }


@version
def reconciled_publish_gate(data):
    checks = [
        (
            "catalogue",
            row["rule_id"],
            row["layer"],
            row["severity"],
            row["outcome"] == "passed",
        )
        for row in data.rows("dq_run_and_publish")
    ]
    for (
        dimension
    ) in "completeness uniqueness validity consistency timeliness referential".split():
        for row in data.rows(f"dq_{dimension}_rules"):
            layer = row["rule_id"].split("_")[0].replace("warehouse", "cross_db")
            checks.append(
                ("shipped", row["rule_id"], layer, row["severity"], row["passed"])
            )
    for job, layer, pass_column in [
        ("payload_contract_violations", "silver", None),
        ("row_contract_validation", "silver", None),
        ("snapshot_contract_violations", "gold", None),
        ("bureau_file_quality", "silver", "passed"),
        ("profile_snapshot_quality", "silver", "must_pass"),
        ("fraud_coverage_daily", "silver", "covered"),
    ]:
        passed = all(row.get(pass_column) for row in data.rows(job))
        checks.append(("contract", job, layer, "MUST_PASS", passed))
    for row in data.rows("reconcile_cross_store"):
        severity = "WARN" if row["check_name"] == "bronze_silver" else "MUST_PASS"
        checks.append(
            ("reconciliation", row["check_name"], "cross_db", severity, row["passed"])
        )

    blocked = {
        layer
        for *_, layer, severity, ok in checks
        if severity == "MUST_PASS" and not ok
    }
    for kind, check_id, layer, severity, passed in checks:
        yield {
            "kind": kind,
            "check_id": check_id,
            "layer": layer,
            "severity": severity,
            "passed": passed,
            "blocking": severity == "MUST_PASS" and not passed,
            "published": (
                not blocked if layer in ("gold", "mart") else layer not in blocked
            ),
        }

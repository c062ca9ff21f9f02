"""Test schema validation against known cases and a reference validator. Payloads are synthetic."""

import json
import random
from collections import defaultdict
from functools import reduce

import pytest

from lendlake import jobs
from lendlake.operators.json_schema import ASSERTION_KEYWORDS, SchemaSet
from lendlake.plans.quality.alerts import ALERTS
from lendlake.plans.schemas.validation import VALIDATION_TOTALS
from tests.support import plain_validator
from tests.support import rows as r
from tests.support.compare import select_columns

TEXT = {"type": "string"}
NUMBER = {"type": "number"}
BOUND_KEYWORDS = sorted(
    keyword
    for keyword in ASSERTION_KEYWORDS
    if keyword.startswith(("min", "max", "exclusive"))
)
RECURSIVE_TREE_SCHEMA = {
    "type": "object",
    "properties": {side: {"anyOf": [{"type": "null"}, {"$ref": "#"}]} for side in "lr"},
}

# Each case is (schema, valid payload, invalid payload, expected "path:keyword" violations).
VALIDATION_CASES = [
    ({"multipleOf": 0.01}, 0.07, 0.075, "/:multipleOf"),
    ({"multipleOf": 2}, 1e300, 1e-30, "/:multipleOf"),
    ({"prefixItems": [TEXT, NUMBER]}, ["a"], ["a", "b", 3], "/1:type"),
    ({"prefixItems": [TEXT], "items": False}, ["a"], ["a", 1, 2], "/:items"),
    ({"contains": TEXT}, {}, [], "/:contains"),
    ({"contains": TEXT, "minContains": 2}, ["a", 1, "b"], ["a", 1], "/:minContains"),
    (
        {"contains": TEXT, "minContains": 0, "maxContains": 0},
        [1],
        ["a"],
        "/:maxContains",
    ),
    ({"patternProperties": {"^x": TEXT}}, {"x1": "", "ax": 1}, {"x/1": 1}, "/x/1:type"),
    (
        {"patternProperties": {"^x": True}, "additionalProperties": False},
        {"x": 1},
        {"y": 1, "z": 2},
        "/:additionalProperties",
    ),
    (
        {"propertyNames": {"maxLength": 2}},
        {"12": 1},
        {"abc": 1, "abcd": 1},
        "/:maxLength",
    ),
    ({"dependentRequired": {"a": ["b"]}}, {"b": 1}, {"a": None}, "/:dependentRequired"),
    (
        {"dependentSchemas": {"a": {"required": ["b"]}}},
        {"c": 1},
        {"a": 1},
        "/:required",
    ),
    (
        {"anyOf": [{"properties": {"a": TEXT}}, True], "unevaluatedProperties": False},
        {"a": "x"},
        {"a": 1},
        "/:unevaluatedProperties",
    ),
    (
        {
            "allOf": [{"prefixItems": [True]}],
            "contains": TEXT,
            "unevaluatedItems": NUMBER,
        },
        [None, 1, "a"],
        [None, None, "a"],
        "/:unevaluatedItems",
    ),
    (
        {"$defs": {"a/~%": TEXT}, "items": {"$ref": "#/$defs/a~1~0%25"}},
        ["a"],
        [1],
        "/0:type",
    ),
    (
        {"prefixItems": [TEXT, {"$ref": "#/prefixItems/0"}]},
        ["a", "b"],
        ["a", 1],
        "/1:type",
    ),
    ({"$defs": {"a": {"$anchor": "code", **TEXT}}, "$ref": "#code"}, "a", 1, "/:type"),
    (
        {
            "$id": "https://schemas.example/feeds/root.json",
            "$defs": {
                "a": NUMBER,
                "b": {"$id": "b", "$defs": {"a": TEXT}, "$ref": "#/$defs/a"},
            },
            "$ref": "/feeds/b",
        },
        "a",
        1,
        "/:type",
    ),
    (
        RECURSIVE_TREE_SCHEMA,
        {"l": {"r": {"l": None}}},
        {"l": {"r": {"l": 1}}},
        "/l:anyOf",
    ),
    (
        {"maxLength": 1, "propertyNames": {"$ref": "#"}},
        {"a": "bc"},
        {"ab": 1},
        "/:maxLength",
    ),
    (
        {
            "$id": "urn:example:strict",
            "$dynamicAnchor": "node",
            "$ref": "urn:example:tree",
            "unevaluatedProperties": False,
            "$defs": {
                "tree": {
                    "$id": "urn:example:tree",
                    "$dynamicAnchor": "node",
                    "properties": {"kids": {"items": {"$dynamicRef": "#node"}}},
                }
            },
        },
        {"kids": [{"kids": [{}]}]},
        {"kids": [{"kids": [{"typo": 1}]}]},
        " ".join(
            f"{path}:unevaluatedProperties"
            for path in ("/", "/kids/0/kids/0", "/kids/0")
        ),
    ),
]


@pytest.fixture
def validate(lake):
    """Validate (schema, value) pairs in Spark, returning ``(path, keyword, property)`` sets."""

    def collect_violations(pairs, registry=()):
        schemas = SchemaSet(lambda: map(json.dumps, registry))
        texts = [json.dumps(schema) for schema, _ in pairs]
        schema_ids = {
            text: schemas.add(text, strict=True) for text in dict.fromkeys(texts)
        }
        rows = [
            (i, schema_ids[texts[i]], json.dumps(value))
            for i, (_, value) in enumerate(pairs)
        ]
        documents_df = lake.spark.createDataFrame(
            rows, "pair int, schema_number int, body string"
        )
        parsed_df = documents_df.selectExpr(
            "*",
            "explode(array(parse_json(body))) AS document",
            "string(NULL) AS problem",
        )
        violations_by_pair = defaultdict(set)
        for pair_index, *violation in schemas.violations(parsed_df, ["pair"]).collect():
            violations_by_pair[pair_index].add(tuple(violation[:3]))
        return [violations_by_pair[i] for i in range(len(pairs))]

    return collect_violations


def summary(violations):
    return " ".join(sorted(f"{path}:{keyword}" for path, keyword, _ in violations))


def random_value(rng, depth=3):
    kind = rng.randrange(4) if depth else 0
    if kind == 0:
        return rng.choice([None, True, 0, 1, 2, 1.5, 0.3, "", "a", "ab", "b1"])
    children = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        children
        if kind == 1
        else dict(zip(rng.sample(["a", "b", "ab", "a/b"], 3), children))
    )


def random_schema(rng, depth, ref_targets):
    """Generate a random JSON Schema.

    In-place references are limited to ``ref_targets``. Subschemas for properties or array items
    may reference any definition.
    """
    if rng.random() < 0.1:
        return rng.random() < 0.6

    def make_in_place():
        return random_schema(rng, depth - 1, ref_targets)

    def make_child():
        return random_schema(rng, depth - 1, ["#", "#/$defs/shared"])

    def make_bound():
        return rng.randrange(3)

    factories = dict.fromkeys(BOUND_KEYWORDS, make_bound) | {
        "type": lambda: rng.sample(["object", "array", "string", "integer", "null"], 3),
        "enum": lambda: [1, "a", [], {}, None],
        "const": lambda: random_value(rng, 1),
        "pattern": lambda: "^a",
        "multipleOf": lambda: rng.choice([2, 0.5, 0.1]),
        "uniqueItems": lambda: True,
        "required": lambda: ["a"],
        "dependentRequired": lambda: {"b": ["a/b"]},
    }
    selected = {
        keyword: factories[keyword] for keyword in rng.sample(sorted(factories), 2)
    }
    if ref_targets and rng.random() < 0.3:
        selected["$ref"] = lambda: rng.choice(ref_targets)
    if depth:
        nested = dict.fromkeys(["not", "if", "then", "else"], make_in_place)
        nested |= dict.fromkeys(
            ["allOf", "anyOf", "oneOf"], lambda: [make_in_place(), make_in_place()]
        )
        nested |= dict.fromkeys(["items", "contains"], make_child)
        nested |= dict.fromkeys(["additionalProperties", "propertyNames"], make_child)
        nested |= dict.fromkeys(
            ["unevaluatedItems", "unevaluatedProperties"], lambda: False
        )
        nested["dependentSchemas"] = lambda: {"a": make_in_place()}
        nested["prefixItems"] = lambda: [make_child()]
        nested["properties"] = lambda: {"a": make_child(), "a/b": make_child()}
        nested["patternProperties"] = lambda: {"^b": make_child()}
        selected |= {
            keyword: nested[keyword]
            for keyword in rng.sample(sorted(nested), 1 + depth)
        }
    return {keyword: factory() for keyword, factory in selected.items()}


def test_each_keyword_accepts_valid_and_rejects_invalid_payloads(validate):
    actual = validate(
        [(schema, value) for schema, *values, _ in VALIDATION_CASES for value in values]
    )
    assert list(map(summary, actual)) == [
        text for *_, errors in VALIDATION_CASES for text in ("", errors)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_validation_matches_reference_validator_on_random_schemas(validate, seed):
    rng = random.Random(seed)
    schemas = [
        {
            "allOf": [random_schema(rng, 2, ["#/$defs/shared"])],
            "$defs": {"shared": random_schema(rng, 1, [])},
        }
        for _ in range(10)
    ]
    pairs = [(schema, random_value(rng)) for schema in schemas for _ in range(40)]
    expected = [plain_validator.violations(value, schema) for schema, value in pairs]
    assert (
        len({keyword for violations in expected for _, keyword, _ in violations}) > 12
    )
    assert validate(pairs) == expected


def test_recursive_schema_validates_deeply_nested_payloads(validate):
    schema = {"type": "object", "additionalProperties": {"$ref": "#"}}
    nested = [reduce(lambda acc, _: {"a": acc}, range(150), leaf) for leaf in ({}, 1)]
    actual = validate(
        [(schema, value) for value in (*nested, {"a/a": 1, "a": {"a": {}}})]
    )
    assert list(map(summary, actual)) == ["", f"{'/a' * 150}:type", "/a/a:type"]


def test_ref_resolves_to_another_registered_schema(validate):
    shared = {"$id": "https://schemas.example/common.json", "$defs": {"phone": TEXT}}
    outdated = shared | {"$defs": {"phone": NUMBER}}
    schema = {
        "$id": "https://schemas.example/request.json",
        "$ref": "common.json#/$defs/phone",
    }
    actual = validate([(schema, "1"), (schema, 1)], registry=[[], shared, outdated])
    assert list(map(summary, actual)) == ["", "/:type"]


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"$ref": "#"}, "circle"),
        (
            {
                "items": {"$ref": "#/$defs/a"},
                "$defs": {"a": {"not": {"$ref": "#/items"}}},
            },
            "circle",
        ),
        ({"propertyNames": {"$ref": "#/propertyNames"}}, "circle"),
        ({"$ref": "https://schemas.example/unregistered.json"}, "leads nowhere"),
        ({"$ref": "#missing"}, "leads nowhere"),
        ({"multipleOf": 0}, "positive"),
        (
            {
                "$ref": "#/$defs/30",
                "$defs": {"0": TEXT}
                | {
                    str(n + 1): {"allOf": [{"$ref": f"#/$defs/{n}"}] * 2}
                    for n in range(30)
                },
            },
            "unfolds",
        ),
    ],
)
def test_unsupported_schema_is_rejected_with_reason(schema, reason):
    assert SchemaSet().add(json.dumps(schema)) is None
    with pytest.raises(ValueError, match=reason):
        SchemaSet().add(json.dumps(schema), strict=True)


def feed_schema_entry(source, schema):
    text = schema if isinstance(schema, str) else json.dumps(schema)
    return r.reference_entry(
        "feed_schema", source=source, version="1.0", status="active", json_schema=text
    )


def test_refs_preserve_validation_results_without_duplicate_violations(lake, run):
    common = {"$id": "urn:example:common", "required": ["phone"]}
    schema = {"$ref": "#/$defs/any", "$defs": {"any": {}}, "required": ["phone"]}
    objects = [r.fraud_request("d1"), r.fraud_request("d2", body={}, object_id=2)]
    entries = [
        feed_schema_entry("common", common),
        feed_schema_entry(
            "fraud_request", schema | {"allOf": [{"$ref": common["$id"]}]}
        ),
    ]
    r.write_tables(lake.input_dir, bronze_objects=objects, reference_entries=entries)
    assert run(jobs.payload_contract_violations) == [
        {"object_id": 2, "path": "/", "keyword": "required", "property": "phone"}
    ]


def test_malformed_row_schema_skips_validation_and_raises_alert(lake, run, stored):
    r.write_tables(
        lake.input_dir,
        bronze_objects=[r.bureau_file("B1", r.subject("p1"))],
        reference_entries=[feed_schema_entry("aecb", "{")],
    )
    assert run(jobs.row_contract_validation) == []
    assert select_columns(stored(VALIDATION_TOTALS), "checked", "unchecked") == [
        {"checked": 0, "unchecked": 1}
    ]
    assert select_columns(stored(ALERTS), "failed_rule_ids") == [
        {"failed_rule_ids": ["aecb"]}
    ]

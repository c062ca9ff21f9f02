"""Recursive reference validator for JSON Schema 2020-12 that shares no code with the library."""

import re
from fractions import Fraction
from functools import reduce
from operator import ge, gt, le, lt

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
SIZE_KEYWORD_SUFFIXES = {"string": "Length", "array": "Items", "object": "Properties"}
RANGE_VIOLATION_OPERATORS = {
    "minimum": lt,
    "maximum": gt,
    "exclusiveMinimum": le,
    "exclusiveMaximum": ge,
}


def violations(value, schema) -> set[tuple[str, str, str]]:
    """Return ``(path, keyword, property)`` per violation. ``$ref`` must be a JSON pointer."""
    return set(_SchemaEvaluation(schema, schema, value, "", "schema").failed)


def _comparison_key(value):
    if isinstance(value, dict):
        return frozenset(
            (name, _comparison_key(member)) for name, member in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_comparison_key, value))
    return JSON_TYPES.get(type(value)), value


class _SchemaEvaluation:
    """Validate a value, tracking violations in ``failed`` and evaluated keys in ``seen``."""

    def __init__(self, root, schema, value, path, parent_keyword):
        self.root = root
        self.schema = schema
        self.value = value
        self.path = path
        self.failed, self.seen = [], set()
        if isinstance(schema, bool):
            self.require(parent_keyword, schema)
            return
        self.on_any_value(JSON_TYPES.get(type(value), "number"))
        self.in_place()
        if isinstance(value, dict):
            self.on_object()
        if isinstance(value, list):
            self.on_array()

    def require(self, keyword, condition, name=""):
        if not condition:
            self.failed.append((self.path or "/", keyword, name))

    def here(self, schema, keyword="", report=True):
        result = _SchemaEvaluation(self.root, schema, self.value, self.path, keyword)
        self.failed += result.failed * report
        if not result.failed and keyword != "not":
            self.seen |= result.seen
        return not result.failed

    def inside(self, key, schema, keyword="", report=True):
        result = _SchemaEvaluation(
            self.root, schema, self.value[key], f"{self.path}/{key}", keyword
        )
        self.failed += result.failed * report
        if keyword != "contains" or not result.failed:
            self.seen.add(key)
        return not result.failed

    def on_any_value(self, json_type):
        schema, value = self.schema, self.value
        value_types = (
            {json_type, "integer"}
            if json_type == "number" and value == int(value)
            else {json_type}
        )
        types = schema.get("type", json_type)
        self.require(
            "type", value_types & set([types] if isinstance(types, str) else types)
        )
        self.require(
            "enum",
            _comparison_key(value) in map(_comparison_key, schema.get("enum", [value])),
        )
        self.require(
            "const",
            _comparison_key(value) == _comparison_key(schema.get("const", value)),
        )
        if suffix := SIZE_KEYWORD_SUFFIXES.get(json_type):
            self.require(f"min{suffix}", len(value) >= schema.get(f"min{suffix}", 0))
            self.require(
                f"max{suffix}", len(value) <= schema.get(f"max{suffix}", len(value))
            )
        if json_type == "string":
            self.require("pattern", re.search(schema.get("pattern", ""), value))
        if json_type == "number":
            for keyword in RANGE_VIOLATION_OPERATORS.keys() & schema.keys():
                self.require(
                    keyword,
                    not RANGE_VIOLATION_OPERATORS[keyword](value, schema[keyword]),
                )
            if divisor := schema.get("multipleOf"):
                self.require(
                    "multipleOf", not Fraction(str(value)) % Fraction(str(divisor))
                )

    def in_place(self):
        schema = self.schema
        if "$ref" in schema:
            self.here(
                reduce(dict.get, schema["$ref"].split("/")[1:], self.root), "$ref"
            )
        for subschema in schema.get("allOf", []):
            self.here(subschema, "allOf")
        for keyword in {"anyOf", "oneOf"} & schema.keys():
            match_count = sum(
                self.here(subschema, report=False) for subschema in schema[keyword]
            )
            self.require(
                keyword, match_count == 1 or match_count and keyword == "anyOf"
            )
        self.require(
            "not", not self.here(schema.get("not", False), "not", report=False)
        )
        if "if" in schema:
            branch = "then" if self.here(schema["if"], report=False) else "else"
            self.here(schema.get(branch, True), branch)

    def on_object(self):
        schema, value = self.schema, self.value
        for name in schema.get("required", []):
            self.require("required", name in value, name)
        for name in value:
            dependencies = schema.get("dependentRequired", {}).get(name, [])
            self.require("dependentRequired", value.keys() >= set(dependencies))
            self.here(
                schema.get("dependentSchemas", {}).get(name, True), "dependentSchemas"
            )
            name_schema = schema.get("propertyNames", True)
            self.failed += _SchemaEvaluation(
                self.root, name_schema, name, self.path, "propertyNames"
            ).failed
            patterns = schema.get("patternProperties", {})
            subschemas = [
                (patterns[p], "patternProperties")
                for p in patterns
                if re.search(p, name)
            ]
            if name in schema.get("properties", {}):
                subschemas.append((schema["properties"][name], "properties"))
            if not subschemas and "additionalProperties" in schema:
                self.require(
                    "additionalProperties", schema["additionalProperties"] is not False
                )
                subschemas.append(
                    (schema["additionalProperties"] or {}, "additionalProperties")
                )
            for subschema, keyword in subschemas:
                self.inside(name, subschema, keyword)
        self.on_the_rest("unevaluatedProperties", value.keys())

    def on_array(self):
        schema = self.schema
        indices = range(len(self.value))
        prefix_schemas = schema.get("prefixItems", [])
        for i in indices:
            if i < len(prefix_schemas):
                self.inside(i, prefix_schemas[i], "prefixItems")
            elif "items" in schema:
                self.require("items", schema["items"] is not False)
                self.inside(i, schema["items"] or {}, "items")
        if schema.get("uniqueItems"):
            self.require(
                "uniqueItems",
                len(set(map(_comparison_key, self.value))) == len(indices),
            )
        if "contains" in schema:
            match_count = sum(
                self.inside(i, schema["contains"], "contains", False) for i in indices
            )
            meets_minimum = match_count >= schema.get("minContains", 1)
            self.require("minContains" if match_count else "contains", meets_minimum)
            self.require(
                "maxContains", match_count <= schema.get("maxContains", match_count)
            )
        self.on_the_rest("unevaluatedItems", set(indices))

    def on_the_rest(self, keyword, keys):
        if keyword in self.schema:
            for key in keys - self.seen:
                self.require(
                    keyword, self.inside(key, self.schema[keyword], report=False)
                )

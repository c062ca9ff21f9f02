"""JSON Schema 2020-12 validation as Spark expressions over VARIANT.

Each schema assertion compiles to a predicate on a path of the parsed document, so any number of
schemas are checked in one scan, without a shuffle and without leaving the JVM. Bounds are compared
as doubles, multiples as decimals, and format is only an annotation.

References are inlined unless the schema is recursive. In that case the document is split into
levels by depth, which are validated against the recursive schemas bottom-up. A recursive reference
then looks up the results already computed for the deeper levels, so nesting depth is unlimited.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame

from lendlake.functions.documents import (
    elements_at,
    members_at,
    number_at,
    string_at,
    type_at,
    value_at,
)
from lendlake.functions.sql import literal, literals, struct_of
from lendlake.operators.schema_references import (
    MALFORMED_SCHEMA_ERRORS,
    REFERENCE_KEYWORDS,
    Registry,
    Subschema,
)

ASSERTION_KEYWORDS = frozenset(
    """$ref $dynamicRef type enum const pattern minLength maxLength minimum maximum exclusiveMinimum
    exclusiveMaximum multipleOf prefixItems items contains minContains maxContains minItems maxItems
    uniqueItems unevaluatedItems required dependentRequired properties patternProperties
    additionalProperties propertyNames minProperties maxProperties unevaluatedProperties allOf anyOf
    oneOf not if then else dependentSchemas""".split()
)
ANNOTATION_KEYWORDS = frozenset(
    """$schema $id $anchor $dynamicAnchor $vocabulary $comment $defs definitions title description
    default examples deprecated readOnly writeOnly format contentEncoding contentMediaType
    contentSchema""".split()
)

# Inlined references can grow exponentially, making even a short schema too large to plan.
MAX_SUBSCHEMAS = 5000

_VIOLATION_FIELDS = ("path", "keyword", "property", "message", "schema_path")
_VIOLATIONS_TYPE = (
    f"array<struct<{', '.join(f'{name}: string' for name in _VIOLATION_FIELDS)}>>"
)
_DECIMAL_TYPE = "decimal(38, 18)"


class SchemaSet:
    """A numbered set of compiled schemas, used to validate documents by their schema number.

    A schema may reference schemas in the ``registry`` by their ``$id``.
    """

    def __init__(self, registry: Registry = tuple) -> None:
        self._registry = registry
        self._checks: list[str] = []

    def add(self, schema_text: str, strict: bool = False) -> int | None:
        """Register a schema and return its number, or None if it cannot be compiled.

        Compilation fails if the schema is malformed or has an unresolvable or circular reference.
        If ``strict``, raise instead, and also reject unknown keywords, since they may be typos.
        """
        try:
            checks = _SchemaCompiler(strict).document(
                Subschema.parse(schema_text, self._registry)
            )
        except (*MALFORMED_SCHEMA_ERRORS, re.error) as error:
            if strict:
                raise ValueError(
                    f"the schema cannot be checked in full: {error}"
                ) from error
            return None
        if checks not in self._checks:
            self._checks.append(checks)
        return self._checks.index(checks)

    def violations(
        self, documents_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per failed assertion.

        ``documents_df`` has the columns ``document`` (VARIANT), ``schema_number`` and ``problem``.
        A document with a non-null problem is skipped, and the problem is its only reported keyword.
        The output has ``(*passthrough_cols, path, keyword, property, message, schema_path)``.
        ``schema_path`` is where the keyword is defined, regardless of the references that led to it.
        """
        skipped_sql = _violation_sql(
            "'/'", "problem", "''", "concat('not validated: ', problem)", "'/'"
        )
        schema_cases = " ".join(
            f"WHEN schema_number = {n} THEN {sql}" for n, sql in enumerate(self._checks)
        )
        violations_sql = f"array_distinct(CASE WHEN problem IS NOT NULL THEN {skipped_sql} {schema_cases} END)"
        validated_df = documents_df.selectExpr(
            *passthrough_cols, f"{violations_sql} AS found"
        )
        # A non-outer inline would make the optimizer evaluate all checks again as a filter.
        return validated_df.selectExpr(*passthrough_cols, "inline_outer(found)").filter(
            "keyword IS NOT NULL"
        )


@dataclass(frozen=True)
class _VariantValue:
    """A value at the JSON path ``route`` in the VARIANT ``root``. Missing values pass all checks.

    ``path`` is SQL for the path reported in violations, and ``address`` for a unique node ID.
    ``entered`` holds the reference targets visited so far, each with its ``depth`` on entry.
    """

    root: str
    route: str = "$"
    path: str | None = None
    address: str = "''"
    depth: int = 0
    entered: tuple[tuple[Subschema, int], ...] = ()
    is_name: bool = False

    @property
    def at(self) -> tuple[str, str]:
        return self.root, self.route

    @property
    def names(self) -> str:
        return f"coalesce(map_keys({members_at(*self.at)}), array())"

    @property
    def members(self) -> str:
        """SQL for an object's ``(key, value)`` entries; empty for other types."""
        return f"coalesce(map_entries({members_at(*self.at)}), array())"

    @property
    def items(self) -> str:
        """SQL for an array's ``(key, value)`` entries, keyed by index; empty for other types."""
        to_entry = "(item, at) -> struct(at AS key, item AS value)"
        return f"transform(coalesce({elements_at(*self.at)}, array()), {to_entry})"

    def inner(self, root: str, route: str, segment: str) -> Self:
        return replace(
            self,
            root=root,
            route=route,
            path=f"concat({self.path or literal('')}, '/', {segment})",
            address=f"concat({self.address}, length({segment}), ':', {segment})",
            depth=self.depth + 1,
        )

    def member(self, name: str) -> Self:
        if re.fullmatch(r"\w+", name):
            return self.inner(self.root, f"{self.route}.{name}", literal(name))
        return self.inner(
            f"{members_at(*self.at)}[{literal(name)}]", "$", literal(name)
        )

    def each(
        self, function: str, entries: str, build_body: Callable[[Self], str]
    ) -> str:
        """Build SQL that applies a higher-order function to the given object or array entries."""
        lambda_var = f"pair{self.depth}"
        child = self.inner(f"{lambda_var}.value", "$", f"string({lambda_var}.key)")
        return f"{function}({entries}, {lambda_var} -> {build_body(child)})"

    def has(self, name: str) -> str:
        return f"({value_at(*self.member(name).at)} IS NOT NULL)"

    def has_type(self, name: str) -> str:
        return {
            "string": f"{type_at(*self.at)} = 'STRING'",
            "boolean": f"{type_at(*self.at)} = 'BOOLEAN'",
            "null": f"is_variant_null({value_at(*self.at)})",
            "number": f"{number_at(*self.at)} IS NOT NULL",
            "integer": f"{number_at(*self.at)} % 1 = 0",
            "array": f"{elements_at(*self.at)} IS NOT NULL",
            "object": f"{members_at(*self.at)} IS NOT NULL",
        }.get(name, "false")

    def equals(self, constant: object) -> str:
        if isinstance(constant, int | float) and not isinstance(constant, bool):
            return f"{number_at(*self.at)} = {literal(float(constant))}"
        return f"to_json({value_at(*self.at)}) = to_json(parse_json({literal(json.dumps(constant))}))"


class _SchemaCompiler:
    """Compiles a schema into a SQL expression for the array of a document's violations."""

    def __init__(self, strict: bool):
        self._strict = strict
        self._recursive: list[Subschema] = []
        self._subschemas = 0

    def document(self, schema: Subschema) -> str:
        checks = self.followed(schema, _VariantValue("document"), "schema")
        if not self._recursive:
            return checks
        node = _VariantValue("node.value", path="node.path", address="node.address")
        # Compiling a recursive schema may append more of them to the list during iteration.
        node_checks = [
            f"CAST({self.followed(target, node)} AS {_VIOLATIONS_TYPE})"
            for target in self._recursive
        ]
        level_results = f"transform(level, node -> array({', '.join(node_checks)}))"
        return f"""aggregate(
            {_nodes_by_depth(_VariantValue("document"), node)},
            CAST(array() AS array<map<string, array<{_VIOLATIONS_TYPE}>>>),
            (below, level) -> array_prepend(below, map_from_arrays(level.address, {level_results})),
            below -> {checks})"""

    def followed(
        self, target: Subschema, value: _VariantValue, parent_keyword: str = "$ref"
    ) -> str:
        """Build SQL for a value's violations of a referenced schema."""
        if (target, value.depth) in value.entered:
            raise ValueError(
                f"the references through '{target.location or '/'}' form a circle"
            )
        if target not in self._recursive and any(
            target == visited for visited, _ in value.entered
        ):
            self._recursive.append(target)
        if target in self._recursive and value.depth and not value.is_name:
            node_results = f"get(below, {value.depth - 1})[{value.address}]"
            return f"coalesce({node_results}[{self._recursive.index(target)}], array())"
        ref_stack = (*value.entered, (target, value.depth))
        return self.checks(target, replace(value, entered=ref_stack), parent_keyword)

    def checks(
        self, schema: Subschema, value: _VariantValue, parent_keyword: str
    ) -> str:
        """Build SQL for the schema violations in a value and its descendants."""
        self._subschemas += 1
        if self._subschemas > MAX_SUBSCHEMAS:
            raise ValueError(f"it unfolds into more than {MAX_SUBSCHEMAS} subschemas")
        if isinstance(schema.body, bool):
            rejection_sql = _Assertions(self, schema, value).refusal(parent_keyword)
            return "array()" if schema.body else rejection_sql
        if (
            unknown := schema.body.keys() - ASSERTION_KEYWORDS - ANNOTATION_KEYWORDS
        ) and self._strict:
            raise ValueError(f"unsupported keywords: {sorted(unknown)}")
        return f"concat({', '.join(_Assertions(self, schema, value)) or 'array()'})"

    def satisfied(self, schema: Subschema, value: _VariantValue) -> str:
        """Build a SQL predicate for whether a value is valid against a schema.

        The schema is treated as a reference, as collecting evaluated keys can re-enter any subschema.
        """
        return f"(size({self.followed(schema, value, 'schema')}) = 0)"


@dataclass(frozen=True)
class _Assertions:
    """The assertions of one schema on one value, each yielded as SQL for its violations."""

    compiler: _SchemaCompiler
    schema: Subschema
    value: _VariantValue

    def __iter__(self) -> Iterator[str]:
        yield from self._on_scalars()
        yield from self._on_sizes()
        yield from self._combined()
        if not self.value.is_name:
            yield from self._on_names()
            yield from self._on_members()
            yield from self._on_items()
            yield from self._on_the_rest()

    def refusal(self, parent_keyword: str) -> str:
        is_present = f"{value_at(*self.value.at)} IS NOT NULL"
        return self._fails(
            parent_keyword, is_present, "is not allowed", at=self.schema.location or "/"
        )

    def _fails(
        self, keyword: str, condition: str, message: str, name: str = "", at: str = ""
    ) -> str:
        """Build SQL that reports a violation when ``condition`` is true.

        Messages describe the constraint and never include the value, which may contain PII.
        """
        fields = (keyword, name, message, at or f"{self.schema.location}/{keyword}")
        return f"IF({condition}, {_violation_sql(self.value.path or "'/'", *map(literal, fields))}, array())"

    def _fails_unless(self, keyword: str, any_of: Iterable[str], message: str) -> str:
        is_valid = " OR ".join(any_of) or "false"
        is_present = f"{value_at(*self.value.at)} IS NOT NULL"
        return self._fails(
            keyword, f"({is_valid}) IS NOT TRUE AND {is_present}", message
        )

    def _in_each(self, entries: str, schema: Subschema, keyword: str) -> str:
        violations_sql = self.value.each(
            "transform",
            entries,
            lambda child: self.compiler.checks(schema, child, keyword),
        )
        return f"flatten({violations_sql})"

    def _fitting(self, entries: str, keyword: str, function: str = "filter") -> str:
        schema = self.schema.part(keyword)
        return self.value.each(
            function, entries, lambda child: self.compiler.satisfied(schema, child)
        )

    def _on_scalars(self) -> Iterator[str]:
        schema = self.schema
        value = self.value
        text = string_at(*self.value.at)
        if "type" in schema:
            types = (
                [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
            )
            expected = " or ".join(types)
            yield self._fails_unless(
                "type", map(value.has_type, types), f"must be {expected}"
            )
        for keyword, options in (
            ("enum", schema.get("enum")),
            ("const", [schema.get("const")]),
        ):
            if keyword in schema:
                strings = [option for option in options if isinstance(option, str)]
                predicates = [f"{text} IN ({literals(strings)})"] if strings else []
                predicates += [
                    value.equals(option) for option in options if option not in strings
                ]
                expected = " or ".join(map(json.dumps, options))
                yield self._fails_unless(keyword, predicates, f"must be {expected}")
        if "pattern" in schema:
            is_mismatch = f"NOT {_matches_any_pattern(text, [schema['pattern']])}"
            yield self._fails("pattern", is_mismatch, f"must match {schema['pattern']}")
        if "multipleOf" in schema:
            divisor = schema["multipleOf"]
            has_remainder = _has_remainder(value, divisor)
            yield self._fails(
                "multipleOf", has_remainder, f"must be a multiple of {divisor}"
            )

    def _on_sizes(self) -> Iterator[str]:
        location = self.value.at
        number = number_at(*location)
        length = f"length({string_at(*location)})"
        item_count = f"array_size({elements_at(*location)})"
        property_count = f"array_size(map_keys({members_at(*location)}))"
        for keyword, comparison, message_template in (
            ("minLength", f"{length} <", "must have a length of at least {}"),
            ("maxLength", f"{length} >", "must have a length of at most {}"),
            ("minimum", f"{number} <", "must be at least {}"),
            ("maximum", f"{number} >", "must be at most {}"),
            ("exclusiveMinimum", f"{number} <=", "must be more than {}"),
            ("exclusiveMaximum", f"{number} >=", "must be less than {}"),
            ("minItems", f"{item_count} <", "must have at least {} items"),
            ("maxItems", f"{item_count} >", "must have at most {} items"),
            (
                "minProperties",
                f"{property_count} <",
                "must have at least {} properties",
            ),
            ("maxProperties", f"{property_count} >", "must have at most {} properties"),
        ):
            if keyword in self.schema:
                bound = self.schema[keyword]
                is_violated = f"{comparison} {literal(float(bound))}"
                yield self._fails(keyword, is_violated, message_template.format(bound))

    def _on_names(self) -> Iterator[str]:
        schema, value = self.schema, self.value
        for name in dict.fromkeys(schema.get("required", ())):
            is_missing = f"NOT {value.has(name)} AND {value.has_type('object')}"
            yield self._fails(
                "required", is_missing, f"lacks the required property {name}", name
            )
        for trigger, required_names in schema.get("dependentRequired", {}).items():
            for name in required_names:
                is_missing = f"{value.has(trigger)} AND NOT {value.has(name)}"
                yield self._fails(
                    "dependentRequired", is_missing, f"has {trigger} but lacks {name}"
                )
        if "propertyNames" in schema:
            name = _VariantValue(
                "CAST(member_name AS variant)", path=value.path, is_name=True
            )
            checks = self.compiler.checks(
                schema.part("propertyNames"), name, "propertyNames"
            )
            yield f"flatten(transform({value.names}, member_name -> {checks}))"

    def _on_members(self) -> Iterator[str]:
        members = self.value.members
        keyword = "additionalProperties"
        for name, subschema in self.schema.parts("properties").items():
            yield self.compiler.checks(subschema, self.value.member(name), "properties")
        for pattern, subschema in self.schema.parts("patternProperties").items():
            matching = f"filter({members}, member -> {_matches_any_pattern('member.key', [pattern])})"
            yield self._in_each(matching, subschema, "patternProperties")
        additional = f"filter({members}, member -> NOT {self._lists('member.key')})"
        if self.schema.get(keyword) is False:
            yield self._fails(
                keyword, f"size({additional}) > 0", "has unlisted properties"
            )
        elif keyword in self.schema:
            yield self._in_each(additional, self.schema.part(keyword), keyword)

    def _lists(self, name: str) -> str:
        """Build a SQL predicate for whether ``properties`` or ``patternProperties`` covers a name."""
        properties = self.schema.get("properties")
        matches = _matches_any_pattern(name, self.schema.get("patternProperties", ()))
        return (
            f"({name} IN ({literals(properties)}) OR {matches})"
            if properties
            else matches
        )

    def _on_items(self) -> Iterator[str]:
        schema = self.schema
        value = self.value
        prefix_schemas = self.schema.parts("prefixItems")
        for index, subschema in prefix_schemas.items():
            item = value.inner(value.root, f"{value.route}[{index}]", f"'{index}'")
            yield self.compiler.checks(subschema, item, "prefixItems")
        remaining = f"filter({value.items}, item -> item.key >= {len(prefix_schemas)})"
        if schema.get("items") is False:
            yield self._fails(
                "items", f"size({remaining}) > 0", "has more items than are listed"
            )
        elif "items" in schema:
            yield self._in_each(remaining, schema.part("items"), "items")
        if schema.get("uniqueItems"):
            serialized = (
                f"coalesce(string({number_at('item.value', '$')}), to_json(item.value))"
            )
            distinct = f"array_distinct(transform({value.items}, item -> {serialized}))"
            has_duplicates = f"size({distinct}) < size({value.items})"
            yield self._fails("uniqueItems", has_duplicates, "must not repeat an item")
        if "contains" in schema:
            min_count = int(schema.get("minContains", 1))
            max_count = schema.get("maxContains")
            checks = (
                self._fails(
                    keyword, is_violated, f"must have {expected} of the described items"
                )
                for keyword, is_violated, expected in (
                    (
                        "contains",
                        f"fitting = 0 AND {min_count} > 0",
                        f"at least {min_count}",
                    ),
                    (
                        "minContains",
                        f"fitting > 0 AND fitting < {min_count}",
                        f"at least {min_count}",
                    ),
                    (
                        "maxContains",
                        f"fitting > {literal(max_count and int(max_count))}",
                        f"at most {max_count}",
                    ),
                )
            )
            matching = self._fitting(value.items, "contains")
            match_count = f"IF({value.has_type('array')}, size({matching}), NULL)"
            yield f"transform(array({match_count}), fitting -> concat({', '.join(checks)}))[0]"

    def _combined(self) -> Iterator[str]:
        """Yield the checks for references, composition keywords and conditionals.

        ``anyOf``, ``oneOf`` and ``not`` fail as a whole; the rest report their subschemas' violations.
        """
        compiler = self.compiler
        schema = self.schema
        value = self.value
        for keyword in filter(schema.__contains__, REFERENCE_KEYWORDS):
            yield compiler.followed(schema.target(keyword), value, keyword)
        for subschema in schema.parts("allOf").values():
            yield compiler.checks(subschema, value, "allOf")
        for keyword, subschema, condition in self._conditional_parts():
            yield f"IF({condition}, {compiler.checks(subschema, value, keyword)}, array())"
        for keyword, comparison, message in (
            ("anyOf", "> 0", "must fit one of the alternatives"),
            ("oneOf", "= 1", "must fit exactly one of the alternatives"),
            ("not", "= 0", "must not fit the excluded schema"),
        ):
            if keyword in schema:
                subschemas = (
                    [schema.part("not")]
                    if keyword == "not"
                    else schema.parts(keyword).values()
                )
                match_count = " + ".join(
                    f"int{compiler.satisfied(subschema, value)}"
                    for subschema in subschemas
                )
                yield self._fails_unless(
                    keyword, [f"{match_count or 0} {comparison}"], message
                )

    def _conditional_parts(self) -> Iterator[tuple[str, Subschema, str]]:
        """Yield ``(keyword, subschema, SQL condition)`` for each conditionally applied subschema."""
        for name, subschema in self.schema.parts("dependentSchemas").items():
            yield "dependentSchemas", subschema, self.value.has(name)
        if "if" in self.schema:
            matches_if = self.compiler.satisfied(self.schema.part("if"), self.value)
            for branch, condition in (
                ("then", matches_if),
                ("else", f"NOT {matches_if}"),
            ):
                if branch in self.schema:
                    yield branch, self.schema.part(branch), condition

    def _on_the_rest(self) -> Iterator[str]:
        for keyword, label, entries, get_local_entries in (
            (
                "unevaluatedProperties",
                "properties",
                self.value.members,
                _Assertions._own_members,
            ),
            ("unevaluatedItems", "items", self.value.items, _Assertions._own_items),
        ):
            if keyword in self.schema:
                unevaluated = f"filter({entries}, pair -> NOT exists(seen, key -> key = pair.key))"
                all_valid = self._fitting(unevaluated, keyword, "forall")
                evaluated_keys = self._evaluated(keyword, entries, get_local_entries)
                is_violated = (
                    f"exists(array({evaluated_keys}), seen -> NOT {all_valid})"
                )
                yield self._fails(
                    keyword,
                    is_violated,
                    f"has {label} that no part of the schema allows",
                )

    def _evaluated(
        self, keyword: str, entries: str, get_local_entries: Callable[[Self], str]
    ) -> str:
        """Build SQL for the keys evaluated by this schema or any subschema the value satisfies."""
        schema = self.schema
        subschemas = [
            schema.target(ref_keyword)
            for ref_keyword in REFERENCE_KEYWORDS
            if ref_keyword in schema
        ]
        for applicator in ("allOf", "anyOf", "oneOf"):
            subschemas += schema.parts(applicator).values()
        subschemas += [schema.part("if")] if "if" in schema else []
        conditional = (branch[1:] for branch in self._conditional_parts())

        keys = [f"{get_local_entries(self)}.key"]
        for subschema, condition in (
            *((subschema, "true") for subschema in subschemas),
            *conditional,
        ):
            nested = replace(self, schema=subschema)
            nested_keys = (
                f"{entries}.key"
                if keyword in subschema
                else nested._evaluated(keyword, entries, get_local_entries)
            )
            is_included = (
                f"{condition} AND {self.compiler.satisfied(subschema, self.value)}"
            )
            keys.append(f"IF({is_included}, {nested_keys}, array())")
        return f"concat({', '.join(keys)})"

    def _own_members(self) -> str:
        if "additionalProperties" in self.schema:
            return self.value.members
        return f"filter({self.value.members}, member -> {self._lists('member.key')})"

    def _own_items(self) -> str:
        items = self.value.items
        if "items" in self.schema:
            return items
        prefix_items = f"slice({items}, 1, {len(self.schema.get('prefixItems', ()))})"
        if "contains" in self.schema:
            return f"concat({prefix_items}, {self._fitting(items, 'contains')})"
        return prefix_items


def _violation_sql(*values: str) -> str:
    fields = (
        f"{value} AS {name}"
        for value, name in zip(values, _VIOLATION_FIELDS, strict=True)
    )
    return f"array({struct_of(fields)})"


def _nodes_by_depth(document: _VariantValue, node: _VariantValue) -> str:
    """Build SQL for the nested values as ``(value, path, address)``, by level, deepest first."""

    def build_node_struct(child: _VariantValue) -> str:
        return f"struct({child.root} AS value, {child.path} AS path, {child.address} AS address)"

    def build_children(parent: _VariantValue) -> str:
        child_arrays = (
            parent.each("transform", entries, build_node_struct)
            for entries in (parent.members, parent.items)
        )
        return f"concat({', '.join(child_arrays)})"

    depth_bound = f"regexp_count(to_json({document.root}), {literal(r'[\[{]')})"
    next_level = f"flatten(transform(levels[0], node -> {build_children(node)}))"
    return f"""aggregate(sequence(0, {depth_bound}), array({build_children(document)}), (levels, step) ->
        IF(size(levels[0]) = 0, levels, concat(array({next_level}), levels)))"""


def _has_remainder(value: _VariantValue, divisor: float) -> str:
    """Build a SQL predicate that is true if the value is not a multiple of ``divisor``.

    Uses decimals when both numbers fit, since 0.07 is not a multiple of 0.01 in double precision.
    """
    if isinstance(divisor, bool) or not divisor > 0:
        raise ValueError("multipleOf must be a positive number")
    double_value = number_at(*value.at)
    double_divisor = literal(float(divisor))
    decimal_value = (
        f"try_variant_get({value.root}, {literal(value.route)}, '{_DECIMAL_TYPE}')"
    )
    decimal_divisor = (
        f"try_cast({literal(str(Decimal(repr(divisor))))} AS {_DECIMAL_TYPE})"
    )
    fits_decimal = f"double({decimal_value}) = {double_value} AND double({decimal_divisor}) = {double_divisor}"
    return f"IF({fits_decimal}, try_mod({decimal_value}, {decimal_divisor}) != 0, {double_value} % {double_divisor} != 0)"


def _matches_any_pattern(text: str, patterns: Iterable[str]) -> str:
    predicates = (
        f"{text} RLIKE {literal(_to_java_regex(pattern))}" for pattern in patterns
    )
    return f"({' OR '.join(predicates) or 'false'})"


def _to_java_regex(pattern: str) -> str:
    """Convert a JSON Schema pattern to a Java regex.

    In JSON Schema ``$`` matches only at the end; in Java it also matches before a trailing newline.
    """
    re.compile(re.sub(r"\\[pP]\{[^}]*\}", "x", pattern))
    token_regex = r"\\.|\[(?:\\.|[^\]\\])*\]|\$"
    return re.sub(
        token_regex, lambda match: r"\z" if match[0] == "$" else match[0], pattern
    )

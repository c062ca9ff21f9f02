"""Resolution of ``$ref`` and ``$dynamicRef`` within a JSON schema and across registered schemas.

A reference is a URI, relative to the nearest ``$id``, with a JSON pointer or an anchor as its
fragment. Remote schemas are never fetched, so unregistered schemas cannot be resolved.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field, replace
from typing import Self
from urllib.parse import unquote, urldefrag, urljoin

REFERENCE_KEYWORDS = ("$ref", "$dynamicRef")

# Keywords whose value is a single schema, a list of schemas, or a map of names to schemas.
_SINGLE_SCHEMA_KEYWORDS = """
    additionalProperties contains else if items not propertyNames then unevaluatedItems
    unevaluatedProperties""".split()
_SCHEMA_LIST_KEYWORDS = ["allOf", "anyOf", "oneOf", "prefixItems"]
_SCHEMA_MAP_KEYWORDS = [
    "$defs",
    "definitions",
    "dependentSchemas",
    "patternProperties",
    "properties",
]

# Exceptions raised when reading a schema in which a keyword has the wrong type of value.
MALFORMED_SCHEMA_ERRORS = (
    ValueError,
    TypeError,
    AttributeError,
    LookupError,
    ArithmeticError,
    RecursionError,
)

# Returns the JSON text of each registered schema. If two share an ``$id``, the first is used.
Registry = Callable[[], Iterable[str]]


@dataclass(frozen=True)
class Subschema:
    """A root or nested schema. Equal instances apply the same assertions to every value.

    ``location`` is its path from the document root, prefixed with the URI for external documents.
    ``scope`` is the dynamic scope: each dynamic anchor with the outermost resource that defines it.
    """

    body: dict | bool = field(compare=False)
    index: "_Index" = field(compare=False)
    base: str = field(compare=False, default="")
    location: str = ""
    scope: frozenset[tuple[str, str]] = frozenset()

    @classmethod
    def parse(cls, schema_text: str, registry: Registry = tuple) -> Self:
        index = _Index(registry)
        root = cls(json.loads(schema_text), index)
        index.add(root._identified())
        return root._identified()._entered()

    def __contains__(self, keyword: str) -> bool:
        return isinstance(self.body, dict) and keyword in self.body

    def __getitem__(self, keyword: str):
        return self.body[keyword]

    def get(self, keyword: str, default=None):
        return self[keyword] if keyword in self else default

    def part(self, *segments: str | int) -> Self:
        for segment in segments:
            location = f"{self.location}/{segment}"
            self = replace(
                self, body=self.body[segment], location=location
            )._identified()
        return self._entered()

    def parts(self, keyword: str) -> dict[str | int, Self]:
        """Return the subschemas under a keyword, keyed by index or name."""
        container = self.get(keyword, [] if keyword in _SCHEMA_LIST_KEYWORDS else {})
        segments = (
            range(len(container))
            if keyword in _SCHEMA_LIST_KEYWORDS
            else container.keys()
        )
        return {segment: self.part(keyword, segment) for segment in segments}

    def descendants(self) -> Iterator[Self]:
        """Yield this schema and all nested subschemas, without following references."""
        yield self
        children = [
            self.part(keyword) for keyword in _SINGLE_SCHEMA_KEYWORDS if keyword in self
        ]
        for keyword in _SCHEMA_LIST_KEYWORDS + _SCHEMA_MAP_KEYWORDS:
            children += self.parts(keyword).values()
        for child in children:
            yield from child.descendants()

    def target(self, keyword: str) -> Self:
        """Resolve this schema's ``$ref`` or ``$dynamicRef`` in the current dynamic scope."""
        uri, fragment = urldefrag(self[keyword])
        resource = self._absolute(uri)
        fragment = unquote(fragment)
        if fragment.startswith("/"):
            resolved = self.index.find(resource, "")
            for token in fragment[1:].split("/"):
                segment = token.replace("~1", "/").replace("~0", "~")
                resolved = resolved.part(
                    int(segment) if isinstance(resolved.body, list) else segment
                )
        else:
            resolved = self.index.find(resource, fragment)
            if keyword == "$dynamicRef" and resolved.get("$dynamicAnchor") == fragment:
                resolved = self.index.find(
                    dict(self.scope).get(fragment, resource), fragment
                )
        return replace(resolved, scope=self.scope)._entered()

    def _absolute(self, uri: str) -> str:
        return urljoin(self.base, uri) if uri else self.base

    def _identified(self) -> Self:
        if not isinstance(self.get("$id"), str):
            return self
        return replace(self, base=self._absolute(urldefrag(self["$id"]).url))

    def _entered(self) -> Self:
        local_anchors = dict.fromkeys(self.index.dynamic_anchors[self.base], self.base)
        return replace(
            self, scope=frozenset((local_anchors | dict(self.scope)).items())
        )


class _Index:
    """Indexes schemas by ``$id`` and anchor. The registry is loaded only if a reference needs it."""

    def __init__(self, registry: Registry):
        self._registry = registry
        self._places: dict[tuple[str, str], Subschema] = {}
        self.dynamic_anchors: dict[str, set[str]] = defaultdict(set)

    def add(self, root: Subschema) -> None:
        indexed_resources = {resource for resource, _ in self._places}
        for schema in [
            subschema
            for subschema in root.descendants()
            if subschema.base not in indexed_resources
        ]:
            for anchor in (
                "",
                schema.get("$anchor", ""),
                schema.get("$dynamicAnchor", ""),
            ):
                self._places.setdefault((schema.base, anchor), schema)
            if "$dynamicAnchor" in schema:
                self.dynamic_anchors[schema.base].add(schema["$dynamicAnchor"])

    def find(self, resource: str, anchor: str) -> Subschema:
        if (resource, "") not in self._places:
            schema_texts, self._registry = self._registry(), tuple
            for schema_text in schema_texts:
                with suppress(*MALFORMED_SCHEMA_ERRORS):
                    root = Subschema(json.loads(schema_text), self)._identified()
                    if root.base:
                        self.add(replace(root, location=f"{root.base}#"))
        if (resource, anchor) not in self._places:
            raise ValueError(f"the reference {resource}#{anchor} leads nowhere")
        return self._places[resource, anchor]

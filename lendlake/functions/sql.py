"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Use this for every parameter in an expression."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime() if value.utcoffset() is None:
            raise ValueError(f"{value} has no time zone")
        case datetime():
            return f"TIMESTAMP_LTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case bytes():
            return f"X'{value.hex()}'"
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[object]) -> str:
    """Render values as comma-separated literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def map_of(entries: Mapping[object, object], types: str = "string, string") -> str:
    """Render a small Python mapping as a SQL map with the given key and value types."""
    pairs = literals(item for entry in entries.items() for item in entry)
    return f"CAST(map({pairs}) AS map<{types}>)"


def struct_of(fields: Iterable[str]) -> str:
    """Build a struct from columns. Structs compare field by field, and nulls sort first."""
    return f"struct({', '.join(fields)})"


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving input order."""
    cases = (
        f"IF({predicate}, {literal(label)}, NULL)"
        for label, predicate in conditions.items()
    )
    return f"array_compact(array({', '.join(cases)}))"


def exprs(*expressions: str) -> list[Column]:
    """Convert expression strings to columns, for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]


def with_computed(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimizer inlines a projected expression into every filter that references it. It cannot do
    that with the output of a generator, so the values pass through a one-element ``inline``.
    """
    fields = struct_of(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array({fields}))")

"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from datetime import UTC, datetime
from decimal import Decimal
from math import isclose

from pyspark.sql import DataFrame


def as_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def by(column, rows):
    """Index rows by ``column``, asserting that its values are unique."""
    rows = as_rows(rows)
    rows_by_key = {row[column]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{column} repeats"
    return rows_by_key


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in as_rows(rows)]


def _sort_key(row):
    def serialize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        if isinstance(value, int | float | Decimal):
            return f"{round(float(value), 3) + 0.0:.9g}"
        return repr(value)

    return sorted(
        (not isinstance(value, str), col, serialize(value))
        for col, value in row.items()
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual = sorted(as_rows(actual), key=_sort_key)
    expected = sorted(as_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert (
            row.keys() == expected_row.keys()
        ), f"{list(row)} is not {list(expected_row)}"
        assert all(
            _values_equal(row[col], expected_row[col]) for col in row
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

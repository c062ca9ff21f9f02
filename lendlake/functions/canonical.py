"""Canonical JSON serialization for computing evidence hashes.

Keys are sorted by code point, separators are compact, and numbers keep their original format.
This uses an Arrow UDF because Spark's JSON writer reformats numbers (``1.0`` becomes ``1``).
"""

import json
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from lendlake.functions.sql import struct_of


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_number(kind: type, spelling: str) -> int | float | bytes:
    """Parse a numeric literal, or return its raw bytes if it does not round-trip via ``repr``."""
    number = kind(spelling)
    return number if repr(number) == spelling else spelling.encode()


def _serialize_json(value: object) -> str:
    """Serialize the rare document with numbers as raw bytes, which the standard encoder rejects."""
    match value:
        case bytes():
            return value.decode()
        case dict():
            members = (
                f"{_serialize_json(key)}:{_serialize_json(value[key])}"
                for key in sorted(value)
            )
            return f"{{{','.join(members)}}}"
        case list():
            return f"[{','.join(map(_serialize_json, value))}]"
    return json.dumps(value, ensure_ascii=False)


def _canonicalize_objects(parts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(
        parse_int=partial(_parse_number, int),
        parse_float=partial(_parse_number, float),
        parse_constant=_reject_constant,
    ).decode
    encode = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), ensure_ascii=False
    ).encode
    member_names = parts.type.names[1:]

    def canonicalize(base: str, *values: str) -> bytes | None:
        try:
            document = decode(base) | dict(
                zip(member_names, map(decode, values), strict=True)
            )
            try:
                return encode(document).encode()
            except TypeError:
                return _serialize_json(document).encode()
        except (ValueError, RecursionError):
            return None

    columns = (column.to_numpy(zero_copy_only=False) for column in parts.flatten())
    return pa.array(list(map(canonicalize, *columns)), pa.string())


def canonical_object(base: str, member_cols: Sequence[str]) -> Column:
    """Add JSON string columns as members of the JSON object ``base`` and return canonical JSON.

    The result is null if any input is not exactly one JSON value.
    """
    parts = struct_of(
        [
            f"{base} AS _base",
            *(f"coalesce({name}, '') AS {name}" for name in member_cols),
        ]
    )
    return arrow_udf(_canonicalize_objects, "string")(expr(parts))

"""Strict, type-aware JSON accessors built on Spark's VARIANT type.

``from_json`` coerces the number 17 to the string "17" and accepts trailing garbage. Feeds need to
detect these cases, so every accessor here returns null on a JSON type mismatch.
"""

from pyspark.sql import DataFrame

from lendlake.functions.sql import literal, literals, with_computed

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Parse ``text`` into the VARIANT column ``name``; null unless it is exactly one JSON value.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array with its own hash as a sentinel, which is the second element only if nothing trails.
    """
    sentinel = f"xxhash64({text})"
    wrapped_df = with_computed(
        df,
        _seal=sentinel,
        _sealed=f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))",
    )
    is_single_value = "try_variant_get(_sealed, '$[1]', 'bigint') = _seal"
    return wrapped_df.selectExpr(
        "* EXCEPT (_seal, _sealed)",
        f"explode(array(IF({is_single_value}, variant_get(_sealed, '$[0]'), NULL))) AS {name}",
    )


def with_json_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """Parse ``text`` into the VARIANT column ``name``; null unless it is a single JSON object."""
    starts_with_brace = f"{text} RLIKE {literal(r'^\s*\{')}"
    candidates_df = df.selectExpr(
        "*", f"IF({starts_with_brace}, {text}, NULL) AS _object_text"
    )
    return with_json(candidates_df, "_object_text", name).drop("_object_text")


def _try_variant_get(document: str, path: str, data_type: str) -> str:
    return f"try_variant_get({document}, {literal(path)}, '{data_type}')"


def value_at(document: str, path: str) -> str:
    """Extract the VARIANT at a path. Only a missing value is SQL null; JSON null is a VARIANT."""
    return _try_variant_get(document, path, "variant")


def type_at(document: str, path: str) -> str:
    """Return the Spark type name of the value at a path, such as STRING or ARRAY<BIGINT>."""
    return f"schema_of_variant({value_at(document, path)})"


def string_at(document: str, path: str) -> str:
    """Extract the JSON string at a path."""
    return f"IF({type_at(document, path)} = 'STRING', {_try_variant_get(document, path, 'string')}, NULL)"


def boolean_at(document: str, path: str) -> str:
    """Extract the JSON boolean at a path."""
    return f"IF({type_at(document, path)} = 'BOOLEAN', {_try_variant_get(document, path, 'boolean')}, NULL)"


def number_at(document: str, path: str) -> str:
    """Extract the JSON number at a path as a double."""
    type_name = f"substring_index({type_at(document, path)}, '(', 1)"
    return f"IF({type_name} IN ({literals(_NUMBER_TYPES)}), {_try_variant_get(document, path, 'double')}, NULL)"


def integer_text_at(document: str, path: str) -> str:
    """Extract the JSON integer at a path as text. Integers over 64 bits parse as wide decimals."""
    type_pattern = literal(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))")
    text = _try_variant_get(document, path, "string")
    return f"IF({type_at(document, path)} RLIKE {type_pattern}, {text}, NULL)"


def strings_at(document: str, path: str) -> str:
    """Extract the JSON array at a path if it is empty or contains only strings."""
    values = _try_variant_get(document, path, "array<string>")
    return f"""IF({type_at(document, path)} IN ('ARRAY<STRING>', 'ARRAY<VOID>')
                  AND forall({values}, element -> element IS NOT NULL), {values}, NULL)"""


def members_at(document: str, path: str = "$") -> str:
    """Extract the JSON object at a path as a map from key to VARIANT."""
    return _try_variant_get(document, path, "map<string, variant>")


def elements_at(document: str, path: str = "$") -> str:
    """Extract the JSON array at a path as an array of VARIANT."""
    return _try_variant_get(document, path, "array<variant>")


def to_json_text(value: str) -> str:
    """Serialize a struct, array or map to JSON, keeping nulls, with microsecond UTC timestamps."""
    time_format = literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    options = f"'ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {time_format}"
    return f"to_json({value}, map({options}))"

"""Format validation and normalization of personal identifiers for matching."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lendlake.functions.sql import literal, with_computed

# Regex patterns for a valid national id, E.164 phone number and UUID.
EMIRATES_ID_FORMAT = r"[0-9]{3}-[0-9]{4}-[0-9]{7}-[0-9]"
PHONE_FORMAT = r"\+[0-9]{6,15}"
UUID_FORMAT = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def matches_format(text: str, pattern: str) -> str:
    """Check whether the entire string matches a pattern; null for null input."""
    return f"({text} RLIKE {literal(rf'^(?:{pattern})\z')})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {literal(r'(?U)^\s+|(?<!\s)\s++\z')}, '')"


def normalize_email(email: str) -> str:
    """Trim and lowercase an email. Empty input becomes null; whitespace-only input becomes ''."""
    return f"lower({trim_whitespace(f"nullif({email}, '')")})"


def normalize_phone(phone: str) -> str:
    """Keep only the Unicode digits and plus signs of a phone number; null if there are none."""
    return f"nullif(regexp_replace({phone}, {literal(r'[^\p{Nd}+]')}, ''), '')"


def _normalize_names(names: pa.Array) -> pa.Array:
    def normalize(name: str) -> str:
        casefolded = unicodedata.normalize("NFKD", name).casefold()
        return "".join([char for char in casefolded if not unicodedata.combining(char)])

    encoded = names.dictionary_encode()
    normalized = pa.array(
        [normalize(name) for name in encoded.dictionary.to_pylist()], pa.string()
    )
    return normalized.take(encoded.indices)


def with_normalized_name(df: DataFrame, name: str = "full_name") -> DataFrame:
    """Add ``full_name_norm``: casefolded, accents stripped, whitespace normalized; null if empty.

    Spark has no Unicode decomposition, so an Arrow UDF is used, but only for non-ASCII names.
    """
    non_ascii_name = expr(f"IF(octet_length({name}) > length({name}), {name}, NULL)")
    folded_df = df.withColumn(
        "_folded", arrow_udf(_normalize_names, "string")(non_ascii_name)
    )
    collapsed = (
        f"regexp_replace(coalesce(_folded, lower({name})), {literal(r'(?U)\s+')}, ' ')"
    )
    return with_computed(
        folded_df, full_name_norm=f"nullif(trim({collapsed}), '')"
    ).drop("_folded")

"""Parse RFC 4180 CSV stored in a string column.

Spark's CSV reader expects files and ``from_csv`` expects one record with a known field count. A
landed export is a whole file in one value, whose records may have missing or extra fields or
span multiple lines.
"""

from lendlake.functions.sql import literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n?|\n|\z)"


def split_csv_records(text: str) -> str:
    """Split CSV text into records, including the header, and strip the line terminators."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 1)"


def split_csv_fields(record: str) -> str:
    """Split a CSV record into fields and unquote them, leaving values otherwise unchanged."""
    fields = f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD})')}, 1)"
    quoted_pattern = literal(f'(?s)"({_QUOTED_CONTENT})"?(.*)')
    content, suffix = (
        f"regexp_extract(field, {quoted_pattern}, {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    return f"""IF(contains({record}, '"'),
                  transform({fields}, field -> {unquoted}),
                  split({record}, ','))"""

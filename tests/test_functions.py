import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from lendlake.functions.canonical import canonical_object
from lendlake.functions.delimited import split_csv_fields, split_csv_records
from lendlake.functions.documents import integer_text_at, with_json
from lendlake.functions.hashing import derived_uuid, hmac_sha256
from lendlake.functions.identifiers import (
    UUID_FORMAT,
    normalize_email,
    matches_format,
    normalize_phone,
    with_normalized_name,
)
from lendlake.functions.sql import literal, with_computed
from lendlake.functions.times import parse_date, parse_timestamp
from tests.support.rows import at, day, sign


@pytest.fixture
def texts(spark):
    return lambda values: spark.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )


@pytest.fixture
def check(texts):
    def check_cases(expression, cases):
        results = texts(cases).selectExpr(expression).toArrow()[0].to_pylist()
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's \\ ${env:HOME} \n{x}",
        True,
        -3,
        0.1,
        Decimal("1.50"),
        b"\0\xff",
        day("2025-01-31"),
    ]
    values.append(at("2025-06-30 18:00:00.000001"))
    df = spark.range(1).selectExpr(
        *(f"{literal(v)} AS c{n}" for n, v in enumerate(values))
    )
    assert list(df.toArrow().to_pylist()[0].values()) == values


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        literal(datetime(2025, 1, 1))


def test_computed_columns_are_not_inlined_into_filters(spark):
    df = with_computed(spark.range(9), digest="sha2(string(id), 256)").filter(
        "digest > 'a' OR digest < '2'"
    )
    assert df._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1


def test_email_normalization(check):
    cases = {
        "  Mira.Vale@Example.COM ": "mira.vale@example.com",
        " \t": "",
        "": None,
        None: None,
    }
    check(normalize_email("text"), cases)


def test_phone_normalization(check):
    check(
        normalize_phone("text"),
        {"+999 (50) 123-4567": "+999501234567", "abc": None, "٠٥+": "٠٥+"},
    )


def test_name_normalization(texts):
    cases = {
        "  Mírà  Valé ": "mira vale",
        "A\t\tB": "a b",
        "Straße": "strasse",
        "ﬁ": "fi",
        " ": None,
        None: None,
    }
    assert dict(with_normalized_name(texts(cases), "text").collect()) == cases


def test_parse_date_returns_null_for_invalid_dates(check):
    invalid = [
        "2025-02-29",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "0000-01-01",
        "2025",
        None,
    ]
    check(
        parse_date("text"), {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid)
    )


def test_parse_timestamp_accepts_only_complete_valid_timestamps(check):
    valid = [
        "2025-06-01T12:00:00Z",
        "2025-06-01 12:00:00",
        "2025-06-01 16:00:00+04",
        "2025-06-01T06:30:00-05:30",
    ]
    invalid = [
        "2025-06-01",
        "2025-06-01T12:00",
        "2025-06-01T24:00:00",
        "2025-06-01T12:00:00+0400",
        "now",
    ]
    check(
        parse_timestamp("text"),
        dict.fromkeys(valid, at("2025-06-01 12:00")) | dict.fromkeys(invalid),
    )


# These are dummy secrets; the long one exceeds the SHA-256 block size.
@pytest.mark.parametrize("secret", ["vendor-secret", "", "é" * 40])
def test_hmac_matches_stdlib(check, secret):
    bodies = ['{"event_id":"e1"}', "", "é" * 500]
    check(
        hmac_sha256("text", secret),
        {body: sign(body, secret) for body in bodies} | {None: None},
    )


def test_derived_ids_are_distinct_uuids(spark):
    ids_df = spark.range(1000).selectExpr(f"{derived_uuid('test', 'id')} AS uuid")
    assert ids_df.filter(matches_format("uuid", UUID_FORMAT)).distinct().count() == 1000


def test_json_must_be_exactly_one_value(texts):
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        None,
    ]
    cases = {
        ' {"a": 1, "a": 2}\n': '{"a":2}',
        "null": "null",
        '"x"': '"x"',
    } | dict.fromkeys(invalid)
    assert (
        dict(
            with_json(texts(cases), "text", "doc")
            .selectExpr("text", "to_json(doc)")
            .collect()
        )
        == cases
    )


def test_json_integers_preserve_precision(check):
    big_int = "1" + "0" * 25
    check(
        integer_text_at("parse_json(text)", "$"),
        {"-7": "-7", big_int: big_int, "7.0": None, '"7"': None},
    )


def test_canonical_json_normalizes_formatting_and_preserves_numeric_literals(texts):
    cases = {
        '{"b": 1, "a": [1.0, {"y": 1E2, "x": -0}]}': '{"text":{"a":[1.0,{"x":-0,"y":1E2}],"b":1}}',
        '"\\u00e9\\/\\u001F\\n"': '{"text":"é/\\u001f\\n"}',
        '{"\U0001f600": true, "Ａ": false}': '{"text":{"Ａ":false,"\U0001f600":true}}',
        None: None,
        "NaN": None,
        '"\\ud800"': None,
        '1, "other": 2': None,
    }
    assert (
        dict(texts(cases).select("text", canonical_object("'{}'", ["text"])).collect())
        == cases
    )


def test_csv_splitting_matches_stdlib_on_random_input(check):
    rng = random.Random(1)
    samples = {
        "".join(rng.choices('ab ,,""\r\n', k=rng.randrange(25))) for _ in range(3000)
    }
    cases = {
        text: [row or [""] for row in csv.reader(io.StringIO(text, newline=""))]
        for text in samples
    }
    check(
        f"transform({split_csv_records('text')}, line -> {split_csv_fields('line')})",
        cases,
    )

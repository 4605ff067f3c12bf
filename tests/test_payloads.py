"""Payload parsers strictly enforce the JSON standard and the target column types."""

import json
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tramlake.functions.payloads import json_object, parse_date, parse_decimal


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.withColumn("value", parser(col("text"))).collect())


def test_json_object_accepts_only_one_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": null}\n',
        '{"a": "]}", "": ""}',
        '{"a": "\\ud83d\\ude8b \\u0000 %s"}',
    ]
    # Synthetic payloads, each intentionally malformed.
    malformed = [
        '{"a": "b"}]}',
        '{"a": "b"}, {}',
        "{}, null]}",
        "{} {}",
        "{}}",
        '{"a": "b",}',
    ]
    malformed += [
        '{"a": "line\nbreak"}',
        '{"a": "\\q"}',
        '{a: "b"}',
        '{"a": NaN}',
        "\x0c{}",
        "[{}]",
    ]
    malformed += ['{"a": "b"},{"end of payload": "x"}] junk', '{"a": "b"}, {"": null}]']
    expected = {text: json.loads(text) for text in valid} | dict.fromkeys(malformed)
    assert parse_texts(spark, json_object, expected) == expected


def test_parse_date_requires_complete_valid_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert parse_texts(spark, parse_date, expected) == expected


def test_parse_decimal_avoids_double_rounding_at_any_precision(spark):
    expected = {
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "0." + "0" * 60 + "1": Decimal("0.00"),
        "999999.994": Decimal("999999.99"),
    } | dict.fromkeys(["999999.995", "9" * 60, "1e3", "+1", ".5", "1.", "１"])
    assert (
        parse_texts(spark, lambda text: parse_decimal(text, "decimal(8,2)"), expected)
        == expected
    )

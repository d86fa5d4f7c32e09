"""Payload decoding: JSON leniency, every supported type, timestamps, partition dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from logferry.functions.decode import (event_date_of, parse_payload_total, parse_timestamp_column,
                                       value_text)
from logferry.specs import FieldSpec, JobSpec

SPEC = JobSpec(topic="t", fields=(
    FieldSpec("s", "string"), FieldSpec("l", "long"), FieldSpec("i", "int"), FieldSpec("h", "short"),
    FieldSpec("b", "byte"), FieldSpec("d", "double"), FieldSpec("f", "float"),
    FieldSpec("z", "boolean"), FieldSpec("ts", "timestamp"), FieldSpec("dt", "date"),
    FieldSpec("bin", "binary"), FieldSpec("m", "decimal(12,2)")))


def _decode(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["p"] for r in df.select("i", parse_payload_total(F.col("t"), SPEC.schema).alias("p"))
            .orderBy("i").collect()]


def test_each_type_valid_and_invalid(spark):
    good, bad = _decode(spark, [
        '{"s": 7, "l": 9007199254740993, "i": 5, "h": 32767, "b": 255, "d": "NaN", "f": 1.5, '
        '"z": true, "ts": "2025-02-03T04:05:06Z", "dt": "2025-02-03T10:00:00", "bin": "AQID", '
        '"m": 12.345}',
        '{"s": [1, 2], "l": "1", "i": 5.0, "h": 32768, "b": 256, "d": "1.5", "f": "x", '
        '"z": "true", "ts": "bad", "dt": 20250203, "bin": "***", "m": 12345678901.5}',
    ])
    assert good["s"] == "7" and good["l"] == 9007199254740993 and good["i"] == 5
    assert good["h"] == 32767 and good["b"] == -1
    assert good["d"] != good["d"]  # NaN
    assert good["f"] == 1.5 and good["z"] is True
    assert good["ts"] == dt.datetime(2025, 2, 3, 4, 5, 6)
    assert good["dt"] == dt.date(2025, 2, 3)
    assert bytes(good["bin"]) == b"\x01\x02\x03"
    assert good["m"] == Decimal("12.35")
    assert bad["s"] == "[1,2]"
    for f in ("l", "i", "h", "b", "d", "f", "z", "ts", "dt", "bin", "m"):
        assert bad[f] is None, f


def test_lenient_json(spark):
    rows = _decode(spark, [
        "{'s': 'single'}", '{"s": "a"} trailing', '{"s": "x", "s": "y"}', '{"S": "case"}',
        '[{"s": "arr"}]', "42", "null", "", "   ", "not json", '{"s": "trunc', None, '{"s": null}',
        '{"l": "1", "s": "kept"}',
    ])
    assert [r["s"] for r in rows] == ["single", "a", "y", None, None, None, None, None, None, None,
                                      None, None, None, "kept"]
    assert all(r is not None for r in rows)


def test_value_text_keeps_text_and_replaces_invalid_bytes(spark):
    # Made-up byte strings: a BOM, an invalid continuation byte, an empty value and a tombstone.
    df = spark.createDataFrame([(1, bytearray(b"\xef\xbb\xbf{\"a\":1} ")), (2, bytearray(b"ok\xffok")),
                                (3, bytearray(b"")), (4, None)], "i int, v binary")
    out = [r["t"] for r in df.select("i", value_text(F.col("v")).alias("t")).orderBy("i").collect()]
    assert out == ["﻿{\"a\":1} ", "ok�ok", "", None]


def test_timestamp_field_pattern_is_exact(spark):
    fmt = "yyyy-MM-dd HH:mm:ss"
    texts = ["2025-02-03 04:05:06", "2025-02-03T04:05:06", "2025-02-03 04:05:06.123",
             "2025-02-03 04:05:06Z", "2025-02-30 00:00:00", "bad", "17", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, shipped_at string")
    out = [r["shipped_at"] for r in parse_timestamp_column(df, "shipped_at", fmt).orderBy("i").collect()]
    assert out == [dt.datetime(2025, 2, 3, 4, 5, 6)] + [None] * 7


def test_timestamp_field_other_types(spark):
    df = spark.createDataFrame([(dt.date(2025, 2, 3), dt.datetime(2025, 2, 3, 1, 2, 3), 5)],
                               "d date, t timestamp, n bigint")
    assert parse_timestamp_column(df, "d", "x").first()["d"] == dt.datetime(2025, 2, 3)
    assert parse_timestamp_column(df, "t", "x").first()["t"] == dt.datetime(2025, 2, 3, 1, 2, 3)
    assert parse_timestamp_column(df, "absent", "x").columns == df.columns
    import pytest
    with pytest.raises(ValueError):
        parse_timestamp_column(df, "n", "x")


def test_event_date_from_each_kind(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 3, 23, 59, 59), "2025-02-04", "garbage")],
                               "t timestamp, s string, g string")
    row = df.select(event_date_of(df, "t").alias("a"), event_date_of(df, "s").alias("b"),
                    event_date_of(df, "g").alias("c")).first()
    assert row["a"] == dt.date(2025, 2, 3) and row["b"] == dt.date(2025, 2, 4) and row["c"] is None

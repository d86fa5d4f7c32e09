"""Type names and spec validation."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from logferry.functions.types import UnsupportedType, resolve_type
from logferry.specs import collect_specs, parse_spec_table, spec_at


@pytest.mark.parametrize("name,expected", [
    (" LONG ", T.LongType()), ("int", T.IntegerType()), ("Integer", T.IntegerType()),
    ("String", T.StringType()), (" STRING ", T.StringType()), ("short", T.ShortType()),
    ("byte", T.ByteType()), ("binary", T.BinaryType()), ("Decimal(12, 2)", T.DecimalType(12, 2)),
    ("decimal(38,0)", T.DecimalType(38, 0)),
])
def test_supported_type_names(name, expected):
    assert resolve_type(name) == expected


@pytest.mark.parametrize("name", ["bigint", "decimal", "decimal(10)", "array<int>", "decimal(39,2)",
                                  "decimal(5,6)", "timestamp_ntz", ""])
def test_unsupported_type_names(name):
    with pytest.raises(UnsupportedType):
        resolve_type(name)


def _specs(spark, rows):
    return spark.createDataFrame(rows, "topic string, version int, effective_from timestamp, spec_json string")


def test_validation_codes_on_made_up_specs(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 2, 1)
    rows = [
        ("a", 1, t0, '{"topic": "a", "fields": [{"name": "id", "type": "string"}], "primary_key": "id"}'),
        ("b", 1, t0, '{"topic": "b", "fields": [{"name": "id", "type": "bigint"}, '
                     '{"name": "id", "type": "string"}, {"name": "kafka_offset", "type": "long"}], '
                     '"primary_key": "nope", "dedup_keys": ["id", "ghost", "event_date"], '
                     '"partition_source": "missing", "timestamp_field": "when"}'),
        ("c", 1, t0, 'not json at all'),
        ("d", 1, t0, '{"topic": "d", "fields": [{"name": "n", "type": "long"}], "timestamp_field": "n"}'),
        ("e", 1, t0, '{"topic": "e", "fields": [{"name": "n", "type": "long"}], "timestamp_field": "t"}'),
    ]
    out = {r["topic"]: r for r in parse_spec_table(_specs(spark, rows)).collect()}
    assert out["a"]["valid"] and list(out["a"]["problems"]) == []
    assert not out["b"]["valid"]
    assert list(out["b"]["problems"]) == sorted([
        "unsupported_type:id", "duplicate_field:id", "reserved_field:kafka_offset",
        "unknown_primary_key:nope", "unknown_dedup_key:ghost", "unknown_partition_source:missing",
        "undeclared_timestamp_field:when"])
    assert not out["c"]["valid"] and list(out["c"]["problems"]) == ["bad_json"]
    assert not out["d"]["valid"] and list(out["d"]["problems"]) == ["timestamp_field_not_string_or_time:n"]
    assert out["e"]["valid"] and list(out["e"]["problems"]) == ["undeclared_timestamp_field:t"]


def test_shipped_spec_table(spark, sf0001):
    specs = collect_specs(spark.read.parquet(f"{sf0001}/topic_specs.parquet"))
    by = {(s.topic, s.version): s for s in specs}
    refunds = by[("shop.refunds", 1)]
    assert not refunds.valid
    assert "unsupported_type:amount" in refunds.problems
    assert "unknown_dedup_key:event_type" in refunds.problems
    accounts = by[("crm.accounts", 1)]
    assert accounts.valid and accounts.problems == ("undeclared_timestamp_field:updated_at",)
    assert by[("shop.orders", 2)].schema["item_count"].dataType == T.IntegerType()
    assert by[("crm.accounts", 2)].schema["tier"].dataType == T.StringType()
    assert spec_at(specs, "shop.orders", "2025-02-09 08:59:59").version == 1
    assert spec_at(specs, "shop.orders", "2025-02-09 09:00:00").version == 2
    assert spec_at(specs, "shop.orders", "2025-01-01 00:00:00") is None

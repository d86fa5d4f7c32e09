"""Drafted fields of a made-up log, and the job configs written from them."""

from __future__ import annotations

import time
from datetime import datetime, timezone
from pathlib import Path

from logferry.plans import draft_specs
from logferry.plans.ingest import fresh_lake
from logferry.specs import spec_from_json
from logferry.tables import Tables

AT = datetime(2025, 2, 3, tzinfo=timezone.utc)
LOG = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def _fields(spark, payloads, repeats=1):
    rows = [("t.x", 0, i, AT, None if p is None else p.encode()) for i, p in enumerate(payloads)] * repeats
    return {r["field"]: r for r in draft_specs.draft_fields(spark.createDataFrame(rows, LOG)).collect()}


def test_types_are_the_simplest_that_most_values_decode_to(spark):
    payloads = ['{"flag": true, "n": %d, "x": 1, "odd": {"a": 1, "a": 2}, "word": "NaN", "none": null, "mixed": 1}' % i for i in range(19)]
    payloads += ['{"flag": "true", "n": 1e3, "x": "-INF", "odd": 1, "word": 2, "mixed": true, "late": "2025-02-03T00:00:00"}']
    fields = _fields(spark, payloads, repeats=2)
    assert {name: r["type"] for name, r in fields.items()} == {
        "flag": "boolean", "n": "long", "x": "long", "odd": "string", "word": "double", "none": "string", "mixed": "long", "late": "string"}
    assert (fields["none"]["present"], fields["none"]["nullable"], fields["late"]["share"]) == (0, True, 0.05)
    assert (fields["n"]["present"], fields["n"]["nullable"], fields["n"]["share"]) == (20, False, 1.0)
    payloads[0] = payloads[0].replace("true", "1")
    assert _fields(spark, payloads)["flag"]["type"] == "string"


def test_only_objects_count_and_names_differ_by_more_than_case(spark):
    fields = _fields(spark, ['{"Id": 1, "id": 2}', "{'id': 'a', 'id': null} tail", '{"ID": 3}', '{"é": NaN}', "{}", "[{}]", "null", "x", "", None])
    assert {name: (r["type"], r["present"], r["share"]) for name, r in fields.items()} == {"id": ("long", 1, 0.2), "é": ("double", 1, 0.2)}


def test_written_configs_are_valid_specs(spark, sf0001, scratch):
    lake = fresh_lake(spark, scratch)
    drafted = draft_specs.draft_topic_spec(spark, sf0001, lake).collect()
    t = Tables(spark, sf0001)
    for topic in {r["topic"] for r in drafted}:
        config, = Path(f"{scratch}/job_configs/topic={topic}").glob("part-*.txt")
        spec = spec_from_json(spark, config.read_text()).require_valid()
        assert sorted(spec.field_names) == sorted(r["field"] for r in drafted if r["topic"] == topic)
        declared = [s for s in t.specs if s.topic == topic and s.valid]
        assert not declared or len(set(spec.field_names) & set(declared[-1].field_names)) >= len(declared[0].field_names)


def test_wide_payloads_are_parsed_once(spark):
    payload = "{" + ", ".join(f'"f{i}": {i}' for i in range(2000)) + "}"
    began = time.monotonic()
    fields = _fields(spark, [payload] * 20)
    assert len(fields) == 2000 and fields["f7"]["type"] == "long" and fields["f7"]["present"] == 20
    assert time.monotonic() - began < 60  # parsing it again for each field takes minutes

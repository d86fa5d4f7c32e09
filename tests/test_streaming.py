"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

from __future__ import annotations

import time
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logferry.operators.cleaning import first_per_key
from logferry.operators.log_profiles import late_records
from logferry.plans import ingest
from logferry.plans.load import decode_records, derive_columns, interval_batches
from logferry.sources.log_table import distinct_records, for_topics
from logferry.specs import versions_of
from logferry.streaming import arrival_log, jobs
from logferry.tables import Tables
from tests.frames import spark_rows

PARTS = 4


def _split(spark, tables_dir, out, first, last):
    """Write the log as PARTS files, each holding the next offsets of every partition."""
    log = spark.read.parquet(f"{tables_dir}/log_records.parquet")
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    ranked = log.withColumn("_part", F.floor(F.percent_rank().over(w) * PARTS - 1e-9).cast("int"))
    for k in range(first, last):
        ranked.where(F.greatest(F.col("_part"), F.lit(0)) == k).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(f"{out}/part={k}")
        time.sleep(1.1)


def _run_twice(spark, sf0001, scratch, job, first=None, **kw):
    src = f"{scratch}/source"
    folders = jobs.StreamFolders(f"{scratch}/job")
    _split(spark, sf0001, src, 0, 2)
    job(spark, sf0001, folders=folders, source=f"{src}/*/*.parquet", **(first or kw))
    _split(spark, sf0001, src, 2, PARTS)
    return job(spark, sf0001, folders=folders, source=f"{src}/*/*.parquet", **kw)


def _same(a, b, cols):
    assert spark_rows(a, cols) == spark_rows(b.select(*cols), cols)


def test_late_records_stream(spark, sf0001, scratch):
    got = _run_twice(spark, sf0001, scratch, jobs.stream_late_records)
    want = late_records(distinct_records(Tables(spark, sf0001).log))
    _same(got, want, want.columns)


def test_window_volume_stream(spark, sf0001, scratch):
    got = _run_twice(spark, sf0001, scratch, jobs.stream_window_volume)
    recs = distinct_records(Tables(spark, sf0001).log)
    want = recs.groupBy("topic", F.window("timestamp", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"))
    _same(got, want, want.columns)


def test_dedup_all_time_stream(spark, sf0001, scratch):
    topic = "iot.meter-readings"
    got = _run_twice(spark, sf0001, scratch, jobs.stream_dedup_all_time)
    t = Tables(spark, sf0001)
    spec = versions_of(t.specs, topic)[-1]
    decoded = derive_columns(decode_records(distinct_records(for_topics(t.log, topic)), [spec]), spec)
    want = first_per_key(decoded, list(spec.dedup_keys))
    _same(got, want, got.columns)


def test_ingest_log_stream_equals_backfill(spark, sf0001, scratch):
    got = _run_twice(spark, sf0001, scratch, jobs.stream_ingest_log, first={"end_of_log": False})
    t = Tables(spark, sf0001)
    want = interval_batches(t.log, t.specs, "shop.orders", ingest.SPAN_START, ingest.SPAN_END)
    cols = [c for c in got.columns if c != "processed_at"]
    _same(got, want, cols)
    quarantine = jobs.stream_quarantine_bad_records(
        spark, sf0001, folders=jobs.StreamFolders(f"{scratch}/job"), source=f"{scratch}/source/*/*.parquet")
    want_q = ingest.quarantine_rows(t)
    _same(quarantine, want_q, want_q.columns)


def _arrivals(t, topic):
    """Arrival times by a walk through each partition: partition, offset, key, value and arrival of every record."""
    high, out = {}, []
    for r in distinct_records(for_topics(t.log, topic)).orderBy("partition", "offset").collect():
        high[r["partition"]] = max(high.get(r["partition"], r["timestamp"]), r["timestamp"])
        out.append((r, high[r["partition"]]))
    return out, max(high.values())


def _silences(t):
    records, end = _arrivals(t, "iot.meter-readings")
    seen = {}
    for r, at in records:
        if r["key"] is not None:
            seen.setdefault(bytes(r["key"]).decode(), set()).add(at)
    out = []
    for key, times in seen.items():
        times = sorted(times)
        out += [(key, at) for at, after in zip(times, [*times[1:], end], strict=True) if after - at > timedelta(hours=12)]
    return out


def _unpaid(t):
    def ids(topic):
        records, end = _arrivals(t, topic)
        names = decode_records(distinct_records(for_topics(t.log, topic)), [versions_of(t.specs, topic)[-1]]).select(
            "kafka_partition", "kafka_offset", "order_id").collect()
        names = {(p, o): name for p, o, name in names}
        return [(names[r["partition"], r["offset"]], at) for r, at in records], end

    (orders, _), (payments, end) = ids("shop.orders"), ids("shop.payments")
    first, paid, hour = {}, {}, timedelta(hours=1)
    for name, at in orders:
        first[name] = min(first.get(name, at), at)
    for name, at in payments:
        paid.setdefault(name, []).append(at)
    return [(name, at) for name, at in first.items() if name is not None and at + hour < end
            and not any(at - hour <= p <= at + hour for p in paid.get(name, []))]


@pytest.mark.parametrize("column", ["partition", "offset"])
def test_late_silent_and_unpaid_do_not_depend_on_how_the_log_is_split(spark, sf0001, scratch, column, monkeypatch):
    """Three runs over files that interleave, with blocks so small that most records are in later ones."""
    monkeypatch.setattr(arrival_log.ArrivalLog.__init__, "__defaults__", (50,))
    src, t = f"{scratch}/source/*/*.parquet", Tables(spark, sf0001)
    found = {}
    for k in (1, 0, 2):
        part = t.log.where(F.col(column) % 3 == k)
        part.unionByName(part.where("offset % 5 = 0")).coalesce(1).write.parquet(f"{scratch}/source/part={k}")
        for job in (jobs.stream_late_records, jobs.silent_meters, jobs.unpaid_orders):
            found[job] = job(spark, sf0001, folders=jobs.StreamFolders(f"{scratch}/{job.__name__}"), source=src)
    want = late_records(distinct_records(t.log))
    _same(found[jobs.stream_late_records], want, want.columns)
    for job, expected in ((jobs.silent_meters, _silences(t)), (jobs.unpaid_orders, _unpaid(t))):
        got = [tuple(r) for r in found[job].collect()]
        assert sorted(got) == sorted(expected) and expected


@pytest.mark.parametrize("column", ["partition", "offset"])
def test_streams_do_not_depend_on_how_the_log_is_split(spark, sf0001, scratch, column):
    """Restarts with default arguments, with files split by partition or with interleaved offsets, equal the batch."""
    src = f"{scratch}/source/*/*.parquet"
    orders, volumes = jobs.StreamFolders(f"{scratch}/orders"), jobs.StreamFolders(f"{scratch}/volumes")
    t = Tables(spark, sf0001)
    for k in (1, 0):
        t.log.where(F.col(column) % 2 == k).coalesce(1).write.parquet(f"{scratch}/source/part={k}")
        got = jobs.stream_ingest_log(spark, sf0001, folders=orders, source=src)
        volume = jobs.stream_window_volume(spark, sf0001, folders=volumes, source=src)
    want = interval_batches(t.log, t.specs, "shop.orders", ingest.SPAN_START, ingest.SPAN_END)
    _same(got, want, [c for c in got.columns if c != "processed_at"])
    quarantine = jobs.stream_quarantine_bad_records(spark, sf0001, folders=orders, source=src)
    _same(quarantine, ingest.quarantine_rows(t), quarantine.columns)
    assert volume.agg(F.sum("records")).first()[0] == distinct_records(t.log).count()


def test_window_load_recovers_from_a_crash_between_append_and_mark(spark, sf0001, scratch, monkeypatch):
    """A load that fails after appending, before marking its windows, is merged when the job resumes."""
    src = f"{scratch}/source"
    folders = jobs.StreamFolders(f"{scratch}/job")
    _split(spark, sf0001, src, 0, 2)
    jobs.stream_ingest_log(spark, sf0001, folders=folders, source=f"{src}/*/*.parquet", end_of_log=False)
    _split(spark, sf0001, src, 2, PARTS)
    real_mark = jobs.WindowLoader._mark_done

    def crash_once(self, windows):
        monkeypatch.setattr(jobs.WindowLoader, "_mark_done", real_mark)
        raise RuntimeError("made-up crash after the append, before the done mark")

    monkeypatch.setattr(jobs.WindowLoader, "_mark_done", crash_once)
    with pytest.raises(Exception):
        jobs.stream_ingest_log(spark, sf0001, folders=folders, source=f"{src}/*/*.parquet",
                               end_of_log=False)
    got = jobs.stream_ingest_log(spark, sf0001, folders=folders, source=f"{src}/*/*.parquet")
    t = Tables(spark, sf0001)
    want = interval_batches(t.log, t.specs, "shop.orders", ingest.SPAN_START, ingest.SPAN_END)
    cols = [c for c in got.columns if c != "processed_at"]
    _same(got, want, cols)


@pytest.mark.parametrize("job, owner, step", [
    (jobs.stream_ingest_log, jobs.WindowLoader, "_load"),
    (jobs.stream_quarantine_bad_records, jobs.WindowLoader, "_load"),
    (jobs.unpaid_orders, arrival_log, "prior_high"),
    (jobs.stream_late_records, arrival_log, "prior_high"),
    (jobs.silent_meters, arrival_log, "prior_high"),
    (jobs.stream_window_volume, jobs, "window_volumes"),
    (jobs.stream_dedup_all_time, jobs, "merge_first_by_keys"),
])
def test_a_run_takes_its_records_in_once_however_many_files_hold_them(spark, sf0001, scratch, monkeypatch, job, owner, step):
    Tables(spark, sf0001).log.repartition(3).write.parquet(f"{scratch}/source")
    calls, real = [], getattr(owner, step)
    monkeypatch.setattr(owner, step, lambda *a, **k: calls.append(step) or real(*a, **k))
    got = job(spark, sf0001, folders=jobs.StreamFolders(f"{scratch}/job"), source=f"{scratch}/source/*.parquet", max_files_per_trigger=1)
    assert len(calls) == 1 and not got.isEmpty()

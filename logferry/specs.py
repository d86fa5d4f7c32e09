"""Job specs: how one topic is decoded, cleaned and partitioned.

Specs are kept in a small versioned table (``topic, version, effective_from,
spec_json``).  A version applies to windows starting at or after its
``effective_from`` until the next version.  ``spec_json`` holds ``app_name``,
``topic``, ``table``, ``fields`` (``name``, ``type``, ``nullable``) and the
optional rules ``primary_key``, ``dedup_keys``, ``timestamp_field``,
``timestamp_format`` and ``partition_source``.

:func:`parse_spec_table` parses and validates every version with Spark
expressions.  :func:`collect_specs` then brings the validated versions - a
configuration table of a handful of rows - to the driver as :class:`JobSpec`
objects, since the decode schema has to be a literal of the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.functions.types import resolve_type, resolved_type_name

DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DEFAULT_PARTITION_SOURCE = "kafka_timestamp"

# Columns every loaded row carries besides the payload fields.
METADATA_COLUMNS = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
DERIVED_COLUMNS = ["event_date", "processed_at"]
# Names that keys and partition_source may use besides declared fields.
KEYABLE_EXTRA = METADATA_COLUMNS + DERIVED_COLUMNS

SPEC_SCHEMA = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]))),
    T.StructField("primary_key", T.StringType()),
    T.StructField("dedup_keys", T.ArrayType(T.StringType())),
    T.StructField("timestamp_field", T.StringType()),
    T.StructField("timestamp_format", T.StringType()),
    T.StructField("partition_source", T.StringType()),
])

WARNING_CODES = ("undeclared_timestamp_field",)


def parse_spec_table(specs: DataFrame) -> DataFrame:
    """Parse and validate each spec version.

    Output columns: ``topic, version, effective_from, spec`` (parsed struct),
    ``fields`` (array of ``name, type, nullable, spark_type``), ``valid`` and
    ``problems`` (sorted codes such as ``unsupported_type:<field>``).
    """
    parsed = specs.select(
        "topic", "version", "effective_from",
        F.from_json("spec_json", SPEC_SCHEMA).alias("spec"),
        F.json_object_keys("spec_json").isNull().alias("bad_json"))
    fields = F.transform(
        F.coalesce(F.col("spec.fields"), F.array().cast(SPEC_SCHEMA["fields"].dataType)),
        lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"),
                           F.coalesce(f["nullable"], F.lit(True)).alias("nullable"),
                           resolved_type_name(f["type"]).alias("spark_type")))
    parsed = parsed.withColumn("fields", fields)
    names = F.transform("fields", lambda f: f["name"])
    allowed = F.array_union(names, F.array(*[F.lit(c) for c in KEYABLE_EXTRA]))

    def tagged(code: str, items):
        return F.transform(items, lambda x: F.concat(F.lit(code + ":"), x))

    unsupported = tagged("unsupported_type", F.transform(
        F.filter("fields", lambda f: f["spark_type"].isNull()), lambda f: f["name"]))
    pk = F.col("spec.primary_key")
    unknown_pk = F.when(pk.isNotNull() & ~F.array_contains(allowed, pk),
                        F.array(F.concat(F.lit("unknown_primary_key:"), pk))
                        ).otherwise(F.array().cast("array<string>"))
    dedup = F.coalesce(F.col("spec.dedup_keys"), F.array().cast("array<string>"))
    unknown_dedup = tagged("unknown_dedup_key", F.array_distinct(
        F.filter(dedup, lambda k: ~F.array_contains(allowed, k))))
    ps = F.col("spec.partition_source")
    unknown_ps = F.when(ps.isNotNull() & ~F.array_contains(allowed, ps),
                        F.array(F.concat(F.lit("unknown_partition_source:"), ps))
                        ).otherwise(F.array().cast("array<string>"))
    reserved = tagged("reserved_field", F.array_distinct(F.filter(
        names, lambda n: n.isin(*METADATA_COLUMNS))))
    duplicate = tagged("duplicate_field", F.array_distinct(F.filter(
        names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)))
    tf = F.col("spec.timestamp_field")
    tf_types = F.transform(F.filter("fields", lambda f: f["name"] == tf), lambda f: f["spark_type"])
    tf_bad = F.when(
        tf.isNotNull() & F.exists(tf_types, lambda t: t.isNotNull() & ~t.isin("string", "timestamp", "date")),
        F.array(F.concat(F.lit("timestamp_field_not_string_or_time:"), tf))
    ).otherwise(F.array().cast("array<string>"))
    tf_undeclared = F.when(tf.isNotNull() & ~F.array_contains(names, tf),
                           F.array(F.concat(F.lit("undeclared_timestamp_field:"), tf))
                           ).otherwise(F.array().cast("array<string>"))
    problems = F.array_sort(F.concat(unsupported, unknown_pk, unknown_dedup, unknown_ps,
                                     reserved, duplicate, tf_bad, tf_undeclared))
    problems = F.when(F.col("bad_json"), F.array(F.lit("bad_json"))).otherwise(problems)
    is_error = F.exists("problems", lambda c: ~F.split(c, ":", 2)[0].isin(*WARNING_CODES))
    return (parsed.withColumn("problems", problems)
            .withColumn("valid", ~is_error)
            .drop("bad_json"))


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type_name: str
    nullable: bool = True

    @property
    def data_type(self) -> T.DataType:
        return resolve_type(self.type_name)


@dataclass(frozen=True)
class JobSpec:
    """One version of a topic's load rules."""

    topic: str
    fields: tuple[FieldSpec, ...]
    version: int = 1
    effective_from: datetime | None = None
    app_name: str | None = None
    table: str | None = None
    primary_key: str | None = None
    dedup_keys: tuple[str, ...] = ()
    timestamp_field: str | None = None
    timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT
    partition_source: str = DEFAULT_PARTITION_SOURCE
    valid: bool = True
    problems: tuple[str, ...] = field(default_factory=tuple)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """Decode schema of the payload; every field nullable, as decoding makes it."""
        return T.StructType([T.StructField(f.name, f.data_type, True) for f in self.fields])

    def require_valid(self) -> "JobSpec":
        if not self.valid:
            raise InvalidSpec(f"spec {self.topic} v{self.version} is invalid: {list(self.problems)}")
        return self


class InvalidSpec(ValueError):
    pass


def collect_specs(specs: DataFrame) -> list[JobSpec]:
    """Validated spec versions as :class:`JobSpec` objects, ordered by topic and version.

    Spec tables are configuration (one row per topic and version), so this is
    the one place rows are brought to the driver.
    """
    rows = (parse_spec_table(specs)
            .select("topic", "version", "effective_from", "spec", "fields", "valid", "problems")
            .orderBy("topic", "version").collect())
    out = []
    for r in rows:
        s = r["spec"]
        eff = r["effective_from"]
        if eff is not None and eff.tzinfo is None:
            eff = eff.replace(tzinfo=timezone.utc)
        out.append(JobSpec(
            topic=r["topic"], version=r["version"], effective_from=eff,
            fields=tuple(FieldSpec(f["name"], f["type"], f["nullable"]) for f in r["fields"]),
            app_name=s["app_name"] if s else None,
            table=s["table"] if s else None,
            primary_key=s["primary_key"] if s else None,
            dedup_keys=tuple(s["dedup_keys"] or ()) if s else (),
            timestamp_field=s["timestamp_field"] if s else None,
            timestamp_format=(s["timestamp_format"] if s and s["timestamp_format"]
                              else DEFAULT_TIMESTAMP_FORMAT),
            partition_source=(s["partition_source"] if s and s["partition_source"]
                              else DEFAULT_PARTITION_SOURCE),
            valid=bool(r["valid"]), problems=tuple(r["problems"] or ())))
    return out


def spec_from_json(spark: SparkSession, text: str) -> JobSpec:
    """One job spec given as JSON text, outside any versioned table; it names its own topic."""
    given = spark.range(1).select(
        F.get_json_object(F.lit(text), "$.topic").alias("topic"), F.lit(1).alias("version"),
        F.lit(None).cast("timestamp").alias("effective_from"), F.lit(text).alias("spec_json"))
    return collect_specs(given)[0]


def versions_of(specs: list[JobSpec], topic: str) -> list[JobSpec]:
    return sorted((s for s in specs if s.topic == topic), key=lambda s: s.effective_from)


def spec_at(specs: list[JobSpec], topic: str, at: datetime | str) -> JobSpec | None:
    """The version of ``topic`` with the latest effective_from <= at."""
    if isinstance(at, str):
        at = datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    best = None
    for s in versions_of(specs, topic):
        if s.effective_from is not None and s.effective_from <= at:
            best = s
    return best

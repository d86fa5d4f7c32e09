"""Column expressions that turn message bytes into typed, dated rows.

Decoding is lenient, as a loader of third-party payloads must be: a value that
is not one JSON object, or a field of the wrong type, becomes NULL instead of
failing the load.  All of it is Spark's built-in JSON and datetime machinery,
so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.specs import JobSpec


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(text: Column, schema: T.StructType) -> Column:
    """Parse one JSON object leniently into ``schema`` (Spark's PERMISSIVE mode).

    Missing fields, JSON nulls and wrongly typed fields are NULL; undeclared
    fields are ignored; names match case-sensitively.
    """
    return F.from_json(text, schema)


def parse_payload_total(text: Column, schema: T.StructType) -> Column:
    """Like :func:`parse_payload` but never a NULL struct: NULL text gives all-NULL fields."""
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.coalesce(F.from_json(text, schema), empty)


def object_names(text: Column) -> Column:
    """Top-level names of the text's JSON object, by the parser that decodes payloads; NULL if it isn't one."""
    return F.map_keys(F.from_json(text, T.MapType(T.StringType(), T.StringType())))


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object, by the parser that decodes payloads."""
    return F.from_json(text, T.MapType(T.StringType(), T.StringType())).isNotNull()


def union_fields(versions: list[JobSpec]) -> list[T.StructField]:
    """Fields of all versions in first-declared order; a type change is refused."""
    seen: dict[str, T.DataType] = {}
    order: list[str] = []
    for spec in versions:
        for f in spec.fields:
            dt = f.data_type
            if f.name in seen and seen[f.name] != dt:
                raise ValueError(
                    f"field {f.name!r} of {spec.topic} changes type from "
                    f"{seen[f.name].simpleString()} to {dt.simpleString()}")
            if f.name not in seen:
                seen[f.name] = dt
                order.append(f.name)
    return [T.StructField(n, seen[n], True) for n in order]


def payload_struct(text: Column, versions: list[JobSpec]) -> Column:
    """One lenient parse of the payload into the fields of all versions together.

    Each field decodes independently of the others, so parsing with the union
    of the versions' fields gives every field exactly the value its own
    version's schema would; :func:`payload_fields` then masks the fields a
    row's version does not declare.
    """
    return parse_payload(text, T.StructType(union_fields(versions)))


def payload_fields(payload: Column, version: Column | None, versions: list[JobSpec]) -> list[Column]:
    """Field columns from a parsed payload struct; undeclared fields of a row's version are NULL."""
    cols = []
    for f in union_fields(versions):
        declaring = [s.version for s in versions if f.name in s.field_names]
        value = payload[f.name]
        if version is not None and len(declaring) < len(versions):
            value = F.when(version.isin(declaring), value)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def decode_by_version(text: Column, version: Column | None,
                      versions: list[JobSpec]) -> list[Column]:
    """Decoded field columns for records whose spec version is given per row.

    A field a row's version does not declare is NULL even when the payload
    carries it.  Use :func:`decode_frame` to keep the parse to once per row
    when many fields are extracted.
    """
    return payload_fields(payload_struct(text, versions), version, versions)


def decode_frame(df: DataFrame, text: Column, version: Column | None, versions: list[JobSpec],
                 keep: list[Column]) -> DataFrame:
    """``keep`` columns plus the decoded fields, parsing each payload once.

    The parse lands in its own struct column first; Spark does not inline an
    expensive expression into each of several consumers, so the field
    extraction that follows reads the struct instead of parsing again.
    """
    staged = df.select(*keep, *( [version.alias("_version")] if version is not None else []),
                       payload_struct(text, versions).alias("_payload"))
    ver = F.col("_version") if version is not None else None
    names = [c for c in staged.columns if c not in ("_payload", "_version")]
    return staged.select(*payload_fields(F.col("_payload"), ver, versions), *names)


def parse_timestamp_column(df: DataFrame, field: str | None, fmt: str) -> DataFrame:
    """Convert ``field`` in place with pattern ``fmt``; text not matching exactly is NULL.

    A field already typed timestamp passes through and a date becomes
    midnight.  Unset or undeclared fields leave the frame unchanged.
    """
    if not field or field not in df.columns:
        return df
    dt = df.schema[field].dataType
    if isinstance(dt, T.StringType):
        conv = F.try_to_timestamp(F.col(field), F.lit(fmt))
    elif isinstance(dt, T.TimestampType):
        conv = F.col(field)
    elif isinstance(dt, T.DateType):
        conv = F.col(field).cast("timestamp")
    else:
        raise ValueError(f"timestamp_field {field!r} has type {dt.simpleString()}; "
                         "only string, timestamp or date can be converted")
    return df.withColumn(field, conv)


def event_date_of(df: DataFrame, source: str) -> Column:
    """UTC calendar date of the partition source column; NULL when it cannot be read."""
    if source not in df.columns:
        raise ValueError(f"partition_source {source!r} is not a column of the batch")
    dt = df.schema[source].dataType
    if isinstance(dt, T.DateType):
        return F.col(source)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(source))
    return F.try_to_date(F.col(source).cast("string"))

"""Drafts job specs for new topics from the payloads that the log already holds.

Every payload is parsed once, into its field names and JSON values.  Each value is then of the simplest
kind that a load would decode it as, and kinds are counted by topic and field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.decode import value_text
from logferry.plans.ingest import fresh_lake
from logferry.session import cut_lineage
from logferry.sinks.tables import Lake, session_conf
from logferry.sources.log_table import COORDINATES, distinct_records
from logferry.specs import METADATA_COLUMNS
from logferry.tables import Tables

#: Texts that a load decodes as a number.
NUMBER_WORDS = ["NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF"]
#: Types to declare, simplest first, each with the kinds of values that decode to it; anything decodes to string.
TYPE_KINDS = {"boolean": ["boolean"], "long": ["long"], "double": ["long", "double"]}


def field_kinds(text: Column) -> Column:
    """Names and kinds of a JSON object's top-level values; NULL if the text isn't one object.

    Of a repeated name the last value counts.  A JSON null is of the kind ``null``.
    """
    entries = F.map_entries(F.from_json(text, "map<string, variant>"))
    word = F.try_variant_get

    def entry(e: Column, json_type: Column) -> Column:
        return F.struct(e["key"].alias("name"), F.when(F.is_variant_null(e["value"]), "null")
                        .when(json_type == "BOOLEAN", "boolean").when(json_type == "BIGINT", "long")
                        .when(json_type.rlike("^(DOUBLE|FLOAT|DECIMAL)"), "double")
                        .when((json_type == "STRING") & word(e["value"], "$", "string").isin(NUMBER_WORDS), "double")
                        .otherwise("string").alias("kind"))

    def last_of_each_name(kinds: Column) -> Column:
        names = F.transform(kinds, lambda e: e["name"])
        return F.when(F.size(F.array_distinct(names)) == F.size(names), kinds).otherwise(
            F.filter(kinds, lambda e, i: ~F.exists(F.slice(kinds, i + 2, F.size(kinds)), lambda later: later["name"] == e["name"])))

    return _once(F.transform(entries, lambda e: _once(F.schema_of_variant(e["value"]), lambda t: entry(e, t))), last_of_each_name)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def draft_fields(log: DataFrame, least_share: float = 0.95) -> DataFrame:
    """The fields that each topic's job spec should declare: topic, field, type, nullable, present, share, place.

    The type is the simplest to which ``least_share`` of a field's non-null values decode.  Of names that
    differ by case only, the most frequent is kept, since a table can't hold both.  ``place`` is the
    field's usual position in the payload.  Only names and kinds are shuffled, not payloads, and
    payloads that agree in them are counted together.
    """
    with session_conf(log.sparkSession, spark__sql__variant__allowDuplicateKeys="true"):
        # Other values than objects go after the shuffle: a filter before it would parse every payload again.
        kinds = distinct_records(log.select(*COORDINATES, field_kinds(value_text(F.col("value"))).alias("kinds"))).where(F.col("kinds").isNotNull())
        # An entry without a name counts the topic's objects in the same pass.
        entries = kinds.groupBy("topic", "kinds").agg(F.count(F.lit(1)).alias("n")).select("topic", "n", F.posexplode(F.concat(
            "kinds", F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit("object").alias("kind"))))).alias("place", "entry"))

        def records(*kinds: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("entry.kind").isin(*kinds), F.col("n"))), F.lit(0))

        counts = cut_lineage(entries.groupBy("topic", F.col("entry.name").alias("field")).agg(
            F.sum("n").alias("records"), (F.sum("n") - records("null")).alias("present"), (F.sum(F.col("place") * F.col("n")) / F.sum("n")).alias("place"),
            *[records(*kinds).alias(f"_{name}") for name, kinds in TYPE_KINDS.items()]))
    objects = counts.where(F.col("field").isNull()).select("topic", F.col("records").alias("objects"))
    best = F.min(F.struct((-F.col("records")).alias("order"), *[c for c in counts.columns if c not in ("topic", "records")]))
    named = counts.where(F.col("field").isNotNull()).groupBy("topic", F.lower("field")).agg(best.alias("best")).select("topic", "best.*")
    kind = F.lit("string")
    for name in reversed(TYPE_KINDS):
        kind = F.when((F.col("present") > 0) & (F.col(f"_{name}") >= least_share * F.col("present")), name).otherwise(kind)
    return named.join(objects, "topic").select("topic", "field", kind.alias("type"), (F.col("present") < F.col("objects")).alias("nullable"),
                                               "present", (F.col("present") / F.col("objects")).alias("share"), "place")


def write_job_configs(fields: DataFrame, folder: str) -> None:
    """Write one JSON job config for each topic to ``folder/topic=<topic>``, with its fields in payload order.

    Names that the loader gives to its own columns can't be declared and are left out.
    """
    declared = F.transform(F.array_sort(F.collect_list(F.struct("place", "field", "type", "nullable"))), lambda f: F.struct(
        f["field"].alias("name"), f["type"].alias("type"), f["nullable"].alias("nullable")))
    table = F.concat(F.lit("lake.raw."), F.regexp_replace("topic", "[^A-Za-z0-9]+", "_"))
    configs = fields.where(~F.lower("field").isin(METADATA_COLUMNS)).groupBy("topic").agg(declared.alias("fields")).select(
        "topic", F.to_json(F.struct(F.concat(F.lit("load-"), "topic").alias("app_name"), "topic", table.alias("table"), "fields")))
    configs.write.partitionBy("topic").text(folder)


def draft_topic_spec(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Draft the field list of every topic in the log, write the job configs and return the fields."""
    lake = lake or fresh_lake(spark)
    fields = cut_lineage(draft_fields(Tables(spark, tables_dir).log))
    write_job_configs(fields, f"{lake.root.rstrip('/')}/job_configs")
    return fields.drop("place")

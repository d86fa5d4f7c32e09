"""How far each order came in a fixed sequence of steps, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.operators.cleaning import SURVIVOR_ORDER

STEPS = {"created": "created_at", "paid": "paid_at", "shipped": "shipped_at"}
END = "cancelled"


def order_step_times(orders: DataFrame) -> DataFrame:
    """The time of each step of an order: the first row of that event after the step before it.

    Rows rank by log time, partition and offset.  The first cancellation after the start ends the
    sequence.  Orders that were never created are left out.

    Each step is a minimum by order, joined back to the events that may follow it.  Minima combine
    before the shuffle, so an order with very many rows is never sorted or held in one task.
    """
    events = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lower(F.trim("event_type")).alias("event"), F.struct(*SURVIVOR_ORDER).alias("rank")) \
        .where(F.col("event").isin(*STEPS, END))
    reached = None
    for event, name in STEPS.items():
        following = events.where(F.col("event") == event)
        if reached is not None:
            inside = (F.col("rank") > F.col("last")) & (F.col("ended").isNull() | (F.col("rank") < F.col("ended")))
            following = following.join(reached.select("order_id", "last", "ended"), "order_id").where(inside)
        step = following.groupBy("order_id").agg(F.min("rank").alias("last"))
        if reached is None:
            ends = events.where(F.col("event") == END).join(step, "order_id").where(F.col("rank") > F.col("last")) \
                .groupBy("order_id").agg(F.min("rank").alias("ended"))
            reached = step.join(ends, "order_id", "left").withColumn(name, F.col("last.kafka_timestamp"))
        else:
            reached = reached.drop("last").join(step, "order_id", "left").withColumn(name, F.col("last.kafka_timestamp"))
    outcome = F.when(F.col("last").isNotNull(), "shipped").when(F.col("ended").isNotNull(), "cancelled").otherwise("open")
    return reached.select("order_id", *STEPS.values(), outcome.alias("outcome"))

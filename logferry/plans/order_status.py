"""One row per order from the loaded orders, payments and shipments tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.operators.cleaning import SURVIVOR_ORDER, first_per_key


def order_lifecycle(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order: its first event and account, last status, amount paid and shipping progress.

    Payments and shipments are each reduced to one row per order before they
    are joined, so neither multiplies the other.  A payment loaded by several
    windows counts once, as first logged.  Payments and shipments of unknown
    orders are left out.
    """
    logged = [F.col(c) for c in SURVIVOR_ORDER]
    known = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct(*logged)).alias("_first"),
        F.min(F.when(F.col("account_id").isNotNull(), F.struct(*logged, "account_id"))).alias("_account"),
        F.max(F.struct(*logged, "event_type")).alias("_last"))
    paid = first_per_key(payments.select("payment_id", "order_id", "amount", "captured", *SURVIVOR_ORDER),
                         ["payment_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(F.col("captured"), F.col("amount"))).alias("paid_amount"))
    shipped = shipments.groupBy("order_id").agg(
        F.countDistinct("shipment_id").alias("shipments"), F.min("shipped_at").alias("first_shipped_at"))
    return known.join(paid, "order_id", "left").join(shipped, "order_id", "left").select(
        "order_id", F.col("_account.account_id").alias("account_id"),
        F.col("_first.kafka_timestamp").alias("first_event_at"),
        F.lower(F.trim("_last.event_type")).alias("status"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"), "first_shipped_at")

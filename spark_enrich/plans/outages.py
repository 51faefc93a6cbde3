"""Spells in which the website failed to answer lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_enrich.operators.storage import store
from spark_enrich.sources.tables import read_table

FIRST_FAILURE_STATUS = 500


def lookup_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages over the recorded detail and fund fetches (see :func:`outages`)."""
    columns = ("url", "status", "fetched_at")
    return outages(read_table(spark, root, "detail_responses", *columns).unionByName(read_table(spark, root, "fund_responses", *columns)))


def outages(fetches: DataFrame, *, gap_hours: int = 6) -> DataFrame:
    """One row per run of failed fetches that follow each other within ``gap_hours``, the limit included.

    ``n_ok`` counts successful fetches between an outage's first and last failure, ``n_open``
    its URLs without a success after their last failure in it.

    Time is cut into slots as long as the gap, so all failures of a slot belong together and an
    outage fills neighbouring slots. Only one row per slot, bounded by the calendar, is ordered
    as a whole; fetches find their outage by slot.
    """
    gap = gap_hours * 3600 * 1_000_000
    micros = F.unix_micros("fetched_at")
    slotted = fetches.select("url", "status", "fetched_at", (micros - F.pmod(micros, F.lit(gap))).alias("slot"))
    failed = slotted.where(F.col("status") >= FIRST_FAILURE_STATUS)
    answered = slotted.where("status = 200")

    in_order = Window.orderBy("slot")
    slots = failed.groupBy("slot").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    since_last = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.withColumn("begins", F.when(since_last <= gap, None).otherwise(F.col("first")))
    placed = begins.withColumn("started_at", F.last("begins", ignorenulls=True).over(in_order))
    placed = placed.withColumn("ended_at", F.max("last").over(Window.partitionBy("started_at")))
    placed = store(placed.select("slot", "started_at", "ended_at"), "outage-slots")

    by_url = failed.join(placed, "slot").groupBy("started_at", "ended_at", "url").agg(
        F.count("*").alias("n_failed"), F.max("fetched_at").alias("last_failed"))
    recovered = answered.groupBy("url").agg(F.max("fetched_at").alias("last_ok"))
    still_open = F.col("last_ok").isNull() | (F.col("last_ok") <= F.col("last_failed"))
    found = by_url.join(recovered, "url", "left").groupBy("started_at", "ended_at").agg(
        F.sum("n_failed").alias("n_failed"), F.count("*").alias("n_urls"), F.count_if(still_open).alias("n_open"))
    during = answered.join(placed, "slot").where("fetched_at between started_at and ended_at").groupBy("started_at").agg(F.count("*").alias("n_ok"))
    return found.join(during, "started_at", "left").select(
        "started_at", "ended_at", "n_failed", "n_urls", F.coalesce("n_ok", F.lit(0)).alias("n_ok"), "n_open")

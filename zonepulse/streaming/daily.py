"""The daily incremental session job: one batch per UTC arrival day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.timecols import utc_date
from zonepulse.operators.sessions import DEFAULT_LENGTH
from zonepulse.operators.spatial import map_to_zone, zone_index_for
from zonepulse.session import scratch_path
from zonepulse.streaming.session_store import SLIM, SessionStore


def arrival_days(pings: DataFrame) -> list[dt.date]:
    """The UTC arrival dates present, in order (one small aggregate)."""
    return [r[0] for r in pings.select(utc_date("received_at").alias("d")).distinct().orderBy("d").collect()]


def run_daily_sessions(
    spark: SparkSession, pings: DataFrame, zones: DataFrame, folder: str, length=DEFAULT_LENGTH
) -> DataFrame:
    """Process each arrival day's pings in day order into the session table at ``folder``.

    All pings are mapped to zones once and stored by arrival day, so each day's
    batch reads only its own pings, however many days there are. A day's batch
    can be rerun and leaves the table unchanged. Returns the table after the last day.
    """
    index = zone_index_for(zones)
    store = SessionStore(spark, folder, length)
    days = arrival_days(pings)
    placed = map_to_zone(pings.select("driver", "timestamp", "latitude", "longitude", "received_at"), zones, index)
    zoned = placed.select(*SLIM, utc_date("received_at").alias("arrived"))
    by_day = scratch_path(spark, "arrival-days")
    # Rebalancing gives a day few files, and splits a day that is too large for one task.
    zoned.hint("rebalance", "arrived").write.partitionBy("arrived").parquet(by_day)
    stored = spark.read.schema(zoned.schema).parquet(by_day)
    previous = None
    for day in days:
        key = day.year * 10000 + day.month * 100 + day.day
        store.apply(stored.filter(F.col("arrived") == F.lit(day)), key, previous)
        previous = key
    if previous is None:
        return spark.createDataFrame([], "driver string, session_created_at timestamp, id_zone bigint, count int")
    return store.sessions(previous)

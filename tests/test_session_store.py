"""The stored session table and the stream with a lateness bound, on made-up pings."""

import datetime as dt
import random

from helpers import nodes_of
from zonepulse.streaming import streams

T0 = dt.datetime(2024, 3, 4, 23, 0, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)
ZONED = "driver string, timestamp timestamp, id_zone bigint"


def rows(df):
    return sorted(tuple(r) for r in df.select("driver", "session_created_at", "id_zone", "count").collect())


def days_written(folder, key):
    return sorted(int(p.name.split("=")[1]) for p in (folder / f"sessions/batch={key}").glob("day=*"))


def test_equal_arrival_times_in_two_batches_are_not_late(spark, tmp_path):
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    pings = "driver string, timestamp timestamp, latitude double, longitude double, received_at timestamp"
    fix = lambda driver, minute, arrival: (driver, T0 + minute * MINUTE, 0.5, 0.5, T0 + arrival * MINUTE)
    parts = [
        [fix("a", 0, 0), fix("a", 300, 400)],
        [fix("b", 100, 400), fix("c", 250, 401), fix("d", 100, 401)],
    ]
    zones = spark.createDataFrame([(1, ring)], "id_zone bigint, polygon array<struct<lat:double,lng:double>>")
    for part in parts:
        spark.createDataFrame(part, pings).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    found = streams.sessions_stream_watermark(
        spark, streams.ping_stream(spark, str(tmp_path / "in")), zones, str(tmp_path / "out"), str(tmp_path / "checkpoint")
    )
    assert sorted(r.driver for r in found.collect()) == ["a", "a", "b", "c"]
    assert [r.driver for r in spark.read.parquet(str(tmp_path / "out/late")).collect()] == ["d"]


def test_latest_fix_before_each_arrival(spark):
    rng = random.Random(5)
    fixes = [(T0 + rng.randrange(600) * MINUTE, T0 + rng.randrange(600) * MINUTE) for _ in range(200)]
    fixes += fixes[:20] + [(T0 + 900 * MINUTE, None), (None, T0 + 300 * MINUTE), (None, T0 - MINUTE)]
    pings = spark.createDataFrame(fixes, "timestamp timestamp, received_at timestamp").cache()
    arrived = [(fix, arrival) for fix, arrival in fixes if arrival]
    micros = lambda t: (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    want = {
        micros(arrival): max((micros(f) for f, a in arrived if f and a < arrival), default=None) for _, arrival in arrived
    }
    found = streams.latest_before_arrival(pings)
    # The arrivals are shuffled by hour for the maxima and once more for the row before, each with a row per hour after it.
    assert nodes_of(found).count("ShuffleExchangeExec") == 4
    got = found.selectExpr("unix_micros(received_at) AS at", "_seen").collect()
    assert len(got) == len(want) and {r.at: r._seen for r in got} == want

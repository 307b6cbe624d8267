"""Work that is dealt out in pieces gives the results of the plain computation."""

from __future__ import annotations

import datetime as dt

from helpers import nodes_of
from pyspark.sql import functions as F

from zonepulse import session
from zonepulse.functions.geometry import clearly_beside, segment_contact
from zonepulse.operators import early_leaders, tracks
from zonepulse.operators.spatial import segment_zone_edges
from zonepulse.operators.tracks import driver_legs, zone_crossing_counts
from zonepulse.streaming import streams


def test_small_landed_files_share_a_micro_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(5):
        (tmp_path / "in" / f"{i}.csv").write_text(f"driver,timestamp,latitude,longitude\nd{i},2024-03-04T00:00:00Z,1.0,2.0\n")

    def ingest(name, **size):
        files = streams.landed_file_stream(spark, str(tmp_path / "in"), **size)
        clean = streams.ping_files_stream_ingest(spark, files, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
        return clean.count(), len(list((tmp_path / name / "clean").glob("batch=*")))

    assert ingest("together") == (5, 1)
    assert ingest("apart", bytes_per_batch=1) == (5, 5)


def test_segments_clearly_beside_an_edge_never_touch_it(spark):
    corners = [(float(x), float(y)) for x in (0, 1, 3) for y in (0, 1, 2)]
    rows = [(*p, *q) for p in corners for q in corners if p != q]
    edge = F.struct(*[F.lit(v).alias(k) for k, v in {"ax": 0.0, "ay": 0.0, "cx": 2.0, "cy": 2.0}.items()])
    ends = [F.col(c) for c in ("px", "py", "qx", "qy")]
    found = spark.createDataFrame(rows, "px double, py double, qx double, qy double").select(
        clearly_beside(*ends, edge).alias("beside"), segment_contact(*ends, edge).alias("kind")
    ).collect()
    assert not [r for r in found if r.beside and r.kind]
    assert sum(r.beside for r in found) > 10


def test_crossing_lookup_fits_methods_that_the_jvm_compiles(spark):
    legs = spark.range(3).select(
        F.lit("a").alias("driver"), F.timestamp_seconds("id").alias("from_ts"), F.timestamp_seconds(F.col("id") + 1).alias("to_ts"),
        F.lit(-1.0).alias("x0"), F.lit(0.5).alias("y0"), (F.col("id") + 0.5).alias("x1"), F.lit(0.5).alias("y1"),
    )
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    zones = spark.createDataFrame([(7, ring)], "id_zone bigint, polygon array<struct<lat: double, lng: double>>")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = segment_zone_edges(legs, zones)
        stages = found._jdf.queryExecution().debug().codegenToSeq()
        joins = [s for s in (stages.apply(i) for i in range(stages.size())) if "BroadcastHashJoin" in s._1()]
        assert joins and all(s._3().maxMethodCodeSize() < 8000 for s in joins)
        counts = zone_crossing_counts(found)
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "lambda" in line]
        assert [tuple(r) for r in counts.collect()] == [(7, 3, 5, 1)]
        assert sorted((r.x1, r.kind) for r in found.collect()) == [(0.5, "cross"), (1.5, "cross"), (1.5, "cross"), (2.5, "cross"), (2.5, "cross")]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_driver_legs_send_pings_once_and_skip_copies(spark, tmp_path):
    # Made-up fixes: a driver moves every half hour, and each fix was sent three times.
    step = F.floor(F.col("id") / 3)
    pings = spark.range(12).select(
        F.lit("a").alias("driver"), F.timestamp_seconds(step * 1800).alias("timestamp"),
        step.cast("double").alias("latitude"), F.lit(2.0).alias("longitude"),
    )
    pings.write.parquet(str(tmp_path / "pings"))
    legs = driver_legs(spark.read.parquet(str(tmp_path / "pings")))
    assert sorted((r.y0, r.y1) for r in legs.collect()) == [(0.0, 1.0), (1.0, 2.0), (2.0, 3.0)]
    assert nodes_of(legs).count("ShuffleExchangeExec") <= 2


def test_shifts_are_put_together_from_sessions(spark, monkeypatch):
    seen, previous = [], tracks.with_previous
    monkeypatch.setattr(tracks, "with_previous", lambda df, *args: seen.append(df.count()) or previous(df, *args))
    # Made-up pings: one a minute in two shifts of an hour, two hours apart.
    seconds = F.col("id") * 60 + F.floor(F.col("id") / 60) * 7200
    pings = spark.range(120).select(F.lit("a").alias("driver"), F.timestamp_seconds(seconds).alias("timestamp"))
    shifts = tracks.session_gap_sessions(pings).collect()
    assert [(r.n_pings, r.n_anchored, r.shift_end - r.shift_start) for r in shifts] == [(60, 6, dt.timedelta(minutes=59))] * 2
    assert seen == [12]
    short = tracks.session_gap_sessions(pings, max_gap=dt.timedelta(seconds=30)).collect()
    assert [(r.n_pings, r.n_anchored) for r in short] == [(1, 1)] * 120


def test_early_sessions_are_dealt_by_the_size_of_their_pings(spark, monkeypatch):
    again, sessionize = [], early_leaders.sessionize
    monkeypatch.setattr(early_leaders, "sessionize", lambda df, *args: again.append(df) or sessionize(df, *args))
    # Made-up pings, one of which came two days late.
    pings = spark.range(10).select(
        F.lit("a").alias("driver"), F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), F.lit(1).cast("bigint").alias("id_zone"),
        F.timestamp_seconds(F.col("id") * 60 + F.when(F.col("id") == 5, 172800).otherwise(1)).alias("received_at"),
    )
    found = [(r.early_count, r.final_count, r.settled) for r in early_leaders.early_leader_check(pings).collect()]
    assert found == [(9, 10, False)]
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1)
    assert session.tasks_for(again[0])

"""Erasing drivers from stored files and zone leaders. All drivers are made up for the test."""

from collections import Counter
from zonepulse.operators import erasure
from zonepulse.operators.ranking import top_driver_per_zone
from zonepulse.operators.spatial import map_to_zone
from zonepulse.plans.tables import table


def test_only_files_with_listed_drivers_are_rewritten(spark, tmp_path):
    names = ["Ann", " ann ", "ANN\t", None, "bob", "Änn", "bob"]
    rows = [(name, i) for i, name in enumerate(names)]
    for i, part in enumerate((rows[:4], rows[4:])):
        spark.createDataFrame(part, "driver string, n int").coalesce(1).write.parquet(str(tmp_path / f"table/day={i}"))
    stored = spark.read.parquet(str(tmp_path / "table"))
    left = erasure.erase_from_table(stored, ["aNN  "], str(tmp_path / "once"))
    assert sorted(r.n for r in left.rows.collect()) == [2, 3, 4, 5, 6]
    assert {r.n: r.day for r in left.rows.collect()} == {2: 0, 3: 0, 4: 1, 5: 1, 6: 1}
    assert len(left.superseded) == 1 and "day=0" in left.superseded[0]
    assert spark.read.parquet(str(tmp_path / "once")).count() == 2

    again = erasure.erase_from_table(spark.read.parquet(str(tmp_path / "once")), ["aNN  "], str(tmp_path / "twice"))
    assert again.superseded == [] and not (tmp_path / "twice").exists()


def test_the_busiest_driver(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", 2), (None, 1), (None, 2), (None, 3)]
    pings = spark.createDataFrame(rows, "driver string, s int").selectExpr(
        "driver", "timestamp_seconds(s) as timestamp", "1.0D as latitude", "2.0D as longitude"
    )
    assert erasure.busiest_driver(pings) == ["c"]
    assert erasure.busiest_driver(pings.limit(0)) == []

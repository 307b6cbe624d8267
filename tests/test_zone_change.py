"""Publishing zone documents and comparing two sets of zones, on made-up rings and pings."""

import datetime as dt
import math

from zonepulse.operators.zone_change import zone_change_impact

T0 = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)
ZONES = "id_zone long, polygon array<struct<lat:double,lng:double>>"


def square(lat, lng, size=1.0):
    """A counterclockwise square, as (latitude, longitude)."""
    south, west = float(lat), float(lng)
    return [(south, west), (south, west + size), (south + size, west + size), (south + size, west), (south, west)]


def test_impact_of_changed_zones(spark):
    old = spark.createDataFrame([(1, square(0, 0)), (2, square(0, 1)), (3, square(50, 50)), (9, None)], ZONES)
    new = spark.createDataFrame([(1, square(0, 0)), (4, square(0, 1)), (1, square(0, 2))], ZONES)
    places = {"a": (0.5, 0.5, 3), "b": (0.5, 1.5, 2), "c": (0.5, 2.5, 4), "d": (8.0, 8.0, 5)}
    rows = [(d, T0 + i * dt.timedelta(seconds=9), lat, lng) for d, (lat, lng, n) in places.items() for i in range(n)]
    rows.append(rows[0])
    pings = spark.createDataFrame(rows, "driver string, timestamp timestamp, latitude double, longitude double")
    found = {r.id_zone: tuple(r)[1:] for r in zone_change_impact(pings, old, new).collect()}
    assert found == {
        1: (4, 8, 0, 4, "a", "c", True),
        2: (2, 0, 2, 0, "b", None, True),
        3: (0, 0, 0, 0, None, None, False),
        4: (0, 2, 0, 2, None, "b", True),
    }

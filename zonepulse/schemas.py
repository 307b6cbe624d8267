"""Fixed schemas of the tables the library reads and writes, and input checks.

Every operator checks its input columns and types when it is called, so a
wrong input fails at plan-building time with a clear message instead of deep
inside a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

POINT = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]
)
RING = T.ArrayType(POINT)

# The four columns of a ping as landed: driver id, fix time, position.
PINGS = T.StructType(
    [
        T.StructField("driver", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ZONES = T.StructType(
    [T.StructField("id_zone", T.LongType()), T.StructField("polygon", RING)]
)

# Layout of a published zone document.
ZONE_DOCUMENT = T.StructType(
    [
        T.StructField(
            "zones",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id_zone", T.LongType()),
                        T.StructField("polygon", RING),
                    ]
                )
            ),
        )
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("driver", T.StringType()),
        T.StructField("session_created_at", T.TimestampType()),
        T.StructField("id_zone", T.LongType()),
        T.StructField("count", T.IntegerType()),
    ]
)

LEADERS = T.StructType(
    [
        T.StructField("id_zone", T.LongType()),
        T.StructField("driver", T.StringType()),
        T.StructField("session_created_at", T.TimestampType()),
        T.StructField("count", T.IntegerType()),
    ]
)

TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
INTEGERS = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
NUMBERS = INTEGERS + (T.DoubleType, T.FloatType, T.DecimalType)

PING_SPEC = {
    "driver": (T.StringType,),
    "timestamp": TIMESTAMPS,
    "latitude": (T.DoubleType,),
    "longitude": (T.DoubleType,),
}
ZONE_SPEC = {"id_zone": INTEGERS, "polygon": (T.ArrayType,)}
ZONED_SPEC = {**PING_SPEC, "id_zone": INTEGERS}
SESSION_SPEC = {
    "driver": (T.StringType,),
    "session_created_at": TIMESTAMPS,
    "id_zone": INTEGERS,
    "count": INTEGERS,
}


def require(df: DataFrame, spec: dict, what: str) -> None:
    """Raise ValueError unless ``df`` has every column of ``spec`` with an allowed type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in spec if c not in fields]
    if missing:
        raise ValueError(f"{what}: missing columns {missing}; got {sorted(fields)}")
    wrong = [
        f"{c} is {fields[c].simpleString()}"
        for c, types in spec.items()
        if not isinstance(fields[c], types)
    ]
    if wrong:
        raise ValueError(f"{what}: wrong column types: {', '.join(wrong)}")


def reject_nested(df: DataFrame, what: str) -> None:
    """Raise ValueError when a column holds lists or maps, which flat files cannot hold."""
    bad = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    ]
    if bad:
        raise ValueError(f"{what}: list, map or struct columns cannot be written: {bad}")

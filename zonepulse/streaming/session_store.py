"""A persistent session table kept current as batches of zoned pings arrive.

Anchors depend only on earlier pings, so a late ping at time t can change
only the driver's sessions from the one that may cover t onward. Each batch
restates, per affected driver, the sessions from ``cut`` on: the start of that
session, or t itself. All other sessions are kept as they are.

Storage is plain Parquet under one folder, by batch and by UTC day (counted
from 1970-01-01): ``pings`` holds each batch's zoned pings and ``sessions`` the
days whose sessions the batch changed, each with one row of nulls that keeps the day on
record when no session is left. A day's sessions after some batch are those
that the latest batch up to it wrote; the folders' names tell which. So a batch
reads the stored rows from its earliest ping's day on and writes only the days
that change, however long the history. Each batch overwrites only its own
folders; replaying it (after a failure or restart) leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.timecols import micros
from zonepulse.operators.sessions import DEFAULT_LENGTH, sessionize, to_micros
from zonepulse.session import materialize

SLIM = ["driver", "timestamp", "id_zone"]
SESSION_COLUMNS = ["driver", "session_created_at", "id_zone", "count"]
MICROS_PER_DAY = 86_400_000_000

_PINGS = "driver string, timestamp timestamp, id_zone bigint, batch bigint, day bigint"
_SESSIONS = "driver string, session_created_at timestamp, id_zone bigint, count int, batch bigint, day bigint"


def _day(timestamp: str) -> Column:
    return F.floor(micros(timestamp) / MICROS_PER_DAY).cast("bigint")


class SessionStore:
    def __init__(self, spark: SparkSession, folder: str, length=DEFAULT_LENGTH):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.length = length

    def _write(self, rows: DataFrame, name: str, key: int) -> None:
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/{name}/batch={key}")

    def _folders(self, name: str) -> list[tuple[int, int]]:
        """Each batch and day with a folder under ``name``, in order (a listing, no data read)."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/batch=*/day=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        number = lambda path: int(path.getName().split("=")[1])
        return sorted((number(f.getPath().getParent()), number(f.getPath())) for f in found or [])

    def _stored(self, name: str, schema: str, folders: list[tuple[int, int]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.folder}/{name}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/batch={b}/day={d}" for b, d in folders])

    def _current(self, key: int, since: float = float("-inf")) -> DataFrame:
        """Sessions from day ``since`` on after batch ``key``, read from each day's latest version only."""
        latest = {day: batch for batch, day in self._folders("sessions") if batch <= key and day >= since}
        stored = self._stored("sessions", _SESSIONS, [(batch, day) for day, batch in latest.items()])
        return stored.where(F.col("driver").isNotNull()).select(*SESSION_COLUMNS, "day")

    def sessions(self, key: int) -> DataFrame:
        """The session table as it stood after batch ``key``."""
        return self._current(key).select(*SESSION_COLUMNS)

    def apply(self, batch: DataFrame, key: int, previous: int | None = None) -> DataFrame:
        """Merge ``batch`` (zoned pings) as batch ``key`` on top of batch ``previous``'s table.

        Keys are integers that grow with arrival (a date as yyyymmdd, or a
        micro-batch id).
        """
        length = to_micros(self.length)
        self._write(batch.select(*SLIM, _day("timestamp").alias("day")), "pings", key)
        # Only batches up to this one count, so replaying an old batch sees
        # the pings it saw the first time.
        folders = [(b, d) for b, d in self._folders("pings") if b <= key]
        new = [(b, d) for b, d in folders if b == key]
        fresh = self._stored("pings", _PINGS, new)
        firsts = fresh.groupBy("driver").agg(F.min(micros("timestamp")).alias("_t"))
        # Folders are in order of days, so the first one holds the batch's earliest ping.
        earliest = self._stored("pings", _PINGS, new[:1]).agg(F.min(micros("timestamp"))).first()[0]
        since = float("inf") if earliest is None else (earliest - length) // MICROS_PER_DAY
        stored = self._stored("pings", _PINGS, [(b, d) for b, d in folders if d >= since])
        if previous is None:
            old = self.spark.createDataFrame([], _SESSIONS).select(*SESSION_COLUMNS, "day")
        else:
            old = self._current(previous, since)
        start = micros("session_created_at")
        covering = (
            old.join(firsts, "driver")
            .where((start <= F.col("_t")) & (start >= F.col("_t") - length))
            .groupBy("driver")
            .agg(F.max(start).alias("_a"))
        )
        cuts = firsts.join(covering, "driver", "left").select("driver", F.coalesce("_a", "_t").alias("_cut"))
        affected = stored.join(cuts, "driver").where(micros("timestamp") >= F.col("_cut")).select(*SLIM)
        restated = sessionize(affected, self.length).select(*SESSION_COLUMNS, _day("session_created_at").alias("day"))
        kept = old.join(cuts, "driver", "left").where(F.col("_cut").isNull() | (start < F.col("_cut"))).select(old["*"])
        merged = materialize(self.spark, kept.unionByName(restated))
        # A row that stands in one of the two tables only, changed values included, changes its day.
        both = old.withColumn("_n", F.lit(-1)).unionByName(merged.withColumn("_n", F.lit(1)))
        changed = both.groupBy(*SESSION_COLUMNS, "day").agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
        days = [r.day for r in changed.select("day").distinct().collect()]
        records = self.spark.range(1).select(
            *[F.lit(None).alias(c) for c in SESSION_COLUMNS], F.explode(F.lit(days).cast("array<bigint>")).alias("day")
        )
        self._write(merged.where(F.col("day").isin(days)).unionByName(records), "sessions", key)
        return self.sessions(key)

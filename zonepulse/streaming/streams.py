"""Structured Streaming versions of the ingest and leader jobs.

Every stream writes through ``foreachBatch`` into folders keyed by the
micro-batch id with overwrite, so a batch replayed after a failure or a
restart from the checkpoint replaces its own output instead of adding to it:
the checkpoint records source progress, and the sinks are idempotent per
batch, which together give exactly-once results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonepulse.functions.timecols import micros
from zonepulse.operators.ranking import top_driver_per_zone
from zonepulse.operators.sessions import DEFAULT_LENGTH, to_micros
from zonepulse.operators.spatial import map_to_zone, zone_index_for
from zonepulse.operators.tracks import carry_forward_max, with_previous
from zonepulse.session import materialize
from zonepulse.sources import landing
from zonepulse.streaming.session_store import SESSION_COLUMNS, SessionStore

PING_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("driver", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
PING_COLUMNS = ["driver", "timestamp", "latitude", "longitude"]


def _batch_keys(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a folder ``batch=<id>`` under ``folder`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    keys = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch="):
            keys.append(int(name.split("=", 1)[1]))
    return sorted(keys)


def ping_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Pings landing as Parquet files under ``source``, read as a stream under a fixed schema."""
    return spark.readStream.schema(PING_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def leaders_stream(
    spark: SparkSession, pings: DataFrame, zones: DataFrame, folder: str, checkpoint: str, length=DEFAULT_LENGTH
) -> DataFrame:
    """Keep zone leaders current while pings stream in; no ping is dropped for lateness.

    Each micro-batch is merged into the session store (restating sessions
    that late pings change) and the leader table is published after it under
    ``folder/leaders/batch=<id>``. Returns the latest published table.
    """
    index = zone_index_for(zones)
    store = SessionStore(spark, f"{folder}/store", length)

    def batch(df: DataFrame, batch_id: int) -> None:
        earlier = [k for k in _batch_keys(spark, f"{folder}/store/sessions") if k < batch_id]
        zoned = map_to_zone(df.select(*PING_COLUMNS), zones, index)
        table = store.apply(zoned, batch_id, earlier[-1] if earlier else None)
        top_driver_per_zone(table).write.mode("overwrite").parquet(f"{folder}/leaders/batch={batch_id}")

    _run(pings.writeStream.foreachBatch(batch), checkpoint)
    keys = _batch_keys(spark, f"{folder}/leaders")
    if not keys:
        return spark.createDataFrame([], "id_zone bigint, driver string, session_created_at timestamp, count int")
    return spark.read.parquet(f"{folder}/leaders/batch={keys[-1]}")


def zone_sliding_counts(
    spark: SparkSession, pings: DataFrame, zones: DataFrame, folder: str, checkpoint: str,
    size: str = "30 minutes", slide: str = "5 minutes",
) -> DataFrame:
    """Zoned pings per zone in sliding event-time windows, kept as streaming state.

    Nothing is dropped, so the aggregation runs in complete mode; its state
    lives in the checkpoint, and each batch's full result replaces the
    published table.
    """
    index = zone_index_for(zones)
    zoned = map_to_zone(pings.select(*PING_COLUMNS), zones, index)
    counts = zoned.groupBy("id_zone", F.window("timestamp", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_pings")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.select("id_zone", F.col("w.start").alias("window_start"), "n_pings").write.mode("overwrite").parquet(
            f"{folder}/counts/batch={batch_id}"
        )

    _run(counts.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)
    keys = _batch_keys(spark, f"{folder}/counts")
    if not keys:
        return spark.createDataFrame([], "id_zone bigint, window_start timestamp, n_pings bigint")
    return spark.read.parquet(f"{folder}/counts/batch={keys[-1]}")


def latest_before_arrival(pings: DataFrame) -> DataFrame:
    """Per ``received_at``, the latest fix time among strictly earlier arrivals, in microseconds, as ``_seen``.

    The pings are reduced to one row per arrival time first; running maxima over
    these are built per hour and then joined up, so no task takes them all.
    """
    arrived = pings.filter(F.col("received_at").isNotNull())
    # Stored, as Spark shuffles cached pings again for each use of these rows.
    arrivals = materialize(
        pings.sparkSession, arrived.groupBy("received_at").agg(F.max(micros("timestamp")).alias("_max"))
    )
    running = carry_forward_max(arrivals, None, ["received_at"], F.col("_max"), "_upto").drop("_max")
    return with_previous(running, None, ["received_at"], ["_upto"]).select("received_at", F.col("prev__upto").alias("_seen"))


def sessions_stream_watermark(
    spark: SparkSession, pings: DataFrame, zones: DataFrame, folder: str, checkpoint: str,
    lateness=dt.timedelta(hours=1), length=DEFAULT_LENGTH,
) -> DataFrame:
    """Streaming sessions with a lateness bound; late pings go to a side table.

    A zoned ping is late when its fix time is more than ``lateness`` before
    the latest fix time among zoned pings that arrived strictly earlier, in this
    micro-batch or before. Micro-batches must come in arrival order; where one
    ends between pings that arrived at the same time, these still don't
    make each other late. ``folder/progress`` keeps, per batch, the last arrival
    time, the latest fix time, and the latest among strictly earlier arrivals. A session
    is emitted once its end falls before the bound that the last of these sets,
    since no accepted ping can change it then; what is still open is
    emitted when the stream ends.
    """
    index = zone_index_for(zones)
    store = SessionStore(spark, f"{folder}/store", length)
    late_us = to_micros(lateness)
    length_us = to_micros(length)
    unknown = Row(max_us=None, last_us=None, before_us=None)

    def progress(key: int | None) -> Row:
        return unknown if key is None else spark.read.parquet(f"{folder}/progress/batch={key}").first()

    def batch(df: DataFrame, batch_id: int) -> None:
        earlier = [k for k in _batch_keys(spark, f"{folder}/progress") if k < batch_id]
        previous = earlier[-1] if earlier else None
        was = progress(previous)
        zoned = map_to_zone(df.select(*PING_COLUMNS, "received_at"), zones, index).cache()
        inherited = F.when(micros("received_at") > F.lit(was.last_us), F.lit(was.max_us)).otherwise(F.lit(was.before_us))
        marked = (
            zoned.join(latest_before_arrival(zoned), "received_at")
            .withColumn("_seen", F.greatest("_seen", inherited.cast("bigint")))
            .withColumn("_late", F.coalesce(micros("timestamp") < F.col("_seen") - late_us, F.lit(False)))
            .cache()
        )
        marked.filter("_late").drop("_late", "_seen").write.mode("overwrite").parquet(f"{folder}/late/batch={batch_id}")
        kept = marked.filter(~F.col("_late"))
        table = store.apply(kept.select("driver", "timestamp", "id_zone"), batch_id, previous)
        last = F.max(F.struct(micros("received_at").alias("at"), "_seen"))
        new = marked.agg(F.max(micros("timestamp")).alias("max_us"), last.alias("last")).first()
        now = was
        if new.last is not None:
            now = Row(max_us=max(new.max_us, was.max_us or new.max_us), last_us=new.last.at, before_us=new.last._seen)
        marked.unpersist()
        zoned.unpersist()
        spark.createDataFrame([tuple(now)], "max_us bigint, last_us bigint, before_us bigint").write.mode("overwrite").parquet(
            f"{folder}/progress/batch={batch_id}"
        )
        if now.before_us is None:
            return
        end = micros("session_created_at") + length_us
        final = table.filter(end <= now.before_us - late_us)
        if was.before_us is not None:
            final = final.filter(end > was.before_us - late_us)
        final.write.mode("overwrite").parquet(f"{folder}/emitted/batch={batch_id}")

    _run(pings.writeStream.foreachBatch(batch), checkpoint)
    keys = _batch_keys(spark, f"{folder}/progress")
    if not keys:
        return spark.createDataFrame([], "driver string, session_created_at timestamp, id_zone bigint, count int")
    bound = progress(keys[-1]).before_us
    if _batch_keys(spark, f"{folder}/emitted"):
        emitted = spark.read.parquet(f"{folder}/emitted").select(*SESSION_COLUMNS)
    else:
        emitted = spark.createDataFrame([], "driver string, session_created_at timestamp, id_zone bigint, count int")
    still_open = store.sessions(keys[-1])
    if bound is not None:
        still_open = still_open.filter(micros("session_created_at") + length_us > F.lit(bound - late_us))
    return emitted.unionByName(still_open.select(*SESSION_COLUMNS))


def landed_file_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Landed text files under ``landing_dir`` as a stream of whole files (path, content).

    A micro-batch takes files of ``bytes_per_batch`` in all, and one file at least. Landed files
    are small, so their number would make many micro-batches with little work each.
    """
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(landing_dir)
        .select(F.col("_metadata.file_path").alias("file"), "value")
    )


def ping_files_stream_ingest(spark: SparkSession, files: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Parse landed ping files as they arrive into a clean table and a quarantine.

    The file source records processed files in the checkpoint, so a restart
    skips them; each batch's rows replace that batch's folder, so a replayed
    batch is not counted twice. Returns the clean table.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
            F.col("value")
        )
        lines = df.select("file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
            "file", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
        )
        c = landing.classify_lines(lines).cache()
        landing.of_kind(c, "kept").select(
            "file", "line_no", "driver", "timestamp", "latitude", "longitude"
        ).write.mode("overwrite").parquet(f"{folder}/clean/batch={batch_id}")
        landing.of_kind(c, "rejected").select("file", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{folder}/quarantine/batch={batch_id}")
        c.unpersist()

    _run(files.writeStream.foreachBatch(batch), checkpoint)
    if not _batch_keys(spark, f"{folder}/clean"):
        return spark.createDataFrame(
            [], "file string, line_no int, driver string, timestamp timestamp, latitude double, longitude double"
        )
    return spark.read.parquet(f"{folder}/clean").drop("batch")

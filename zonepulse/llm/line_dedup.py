"""Removing lines that many documents share (menus, footers, licence lines)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import lower_ascii, read_table
from zonepulse.session import materialize

SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text: Column) -> Column:
    """Each line's key: trimmed of ASCII white space, A-Z lower-cased."""
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(SPACE)))


def _mark(key: Column, at: Column) -> Column:
    """A line's position and 128 hash bits of its key, enough for trillions of distinct lines."""
    return F.struct(at.alias("at"), F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep a line found in ``min_docs`` or more documents only in the smallest doc_id holding it.

    Lines are compared by key (trimmed, A-Z lower-cased); keys under
    ``min_chars`` code points always stay, and so do lines repeated inside one
    document only. Returns ``doc_id, n_lines, n_dropped, kept_text``, one row
    per input row; other columns are ignored.

    A null or empty text is one empty line. Rows that repeat a doc_id count as
    one document. Rows without a doc_id keep all lines and don't count.

    Plan: the lines' hashes are exploded with their positions and counted with
    map-side combining, so a line shared by a third of all documents never
    gathers in one task. Only the positions to drop are joined back to the
    texts, whose remaining lines are reassembled by position. The work grows
    with the lines of a text, not with their square.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    marks = F.transform(_line_keys(F.col("text")), lambda key, at: F.when(F.char_length(key) >= min_chars, _mark(key, at)))
    lines = materialize(
        spark, docs.where(F.col("doc_id").isNotNull()).select("doc_id", "version", F.inline(F.array_compact(marks)))
    )
    repeated = materialize(
        spark,
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs"),
    )
    drops = (
        lines.join(repeated, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("at").alias("drops"))
    )
    joined = docs.join(drops, ["doc_id", "version"], "left").select(
        "doc_id", "drops", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drops"))
    kept = F.when(F.col("drops").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda at: F.get("lines", at)))
    return joined.select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept")).select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of what is left."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.components import connected_components
from zonepulse.llm.tables import read_table
from zonepulse.llm.words import LOWER, slices, text_bytes
from zonepulse.session import materialize

BITS = 64
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text whose A-Z are already lower-cased: each bit is the majority of the shingles' hash bits."""
    words = text.split()
    if not words:
        return 0
    body = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    n = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(body[i:j], 42) for i, j in zip(starts[:n].tolist(), stops.tolist())], np.uint64)
    columns = hashes.view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and its text's fingerprint as a signed 64-bit integer, one row per input row."""

    def scan(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part.column("text"))
            body = LOWER[data].tobytes()
            found = [fingerprint(body[i:j], shingle) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """``shift, width`` of as few segments as leave one with at most one of ``distance`` differing bits."""
    n = distance // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(fingerprint: Column, distance: int) -> Column:
    """Each segment with one bit left out, as ``place`` (which bit) and ``rest`` (the segment's other bits)."""
    keys = []
    for shift, width in segments(distance):
        for bit in range(shift, shift + width):
            mask = ((1 << width) - 1) << shift & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(bit).alias("place"), fingerprint.bitwiseAND(F.lit(signed)).alias("rest")))
    return F.inline(F.array(*keys))


def fingerprint_components(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Group distinct fingerprints linked by chains of at most ``distance`` differing bits.

    ``prints`` has one distinct ``fingerprint`` per row; returns ``node,
    component`` for those that have a link. Two such fingerprints agree in
    one segment but for one bit, so they share a variant with that bit left out.

    First every fingerprint is checked against the smallest of each variant
    it has, one row per variant. That settles dense groups of near copies.
    Then an equality join on variants checks the pairs that are not yet in one
    component, so a group of copies never yields all its pairs.
    """
    spark = prints.sparkSession
    close = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    index = prints.select("fingerprint", _variants(F.col("fingerprint"), distance))
    shared = materialize(
        spark,
        index.groupBy("place", "rest")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z"))
        .where("a <> z")
        .drop("z"),
    )
    stars = (
        index.join(shared, ["place", "rest"])
        .where((F.col("fingerprint") != F.col("a")) & close("a", "fingerprint"))
        .select("a", F.col("fingerprint").alias("b"))
    )
    stars = materialize(spark, stars.distinct())
    first = connected_components(stars)
    known = materialize(
        spark,
        prints.join(first, prints["fingerprint"] == first["node"], "left").select(
            "fingerprint", F.coalesce("component", "fingerprint").alias("component")
        ),
    )
    members = known.select("fingerprint", "component", _variants(F.col("fingerprint"), distance))
    left, right = (members.select("place", "rest", F.col("fingerprint").alias(f), F.col("component").alias(c)) for f, c in (("f", "a"), ("g", "b")))
    apart = left.join(
        right,
        (left["place"] == right["place"]) & (left["rest"] == right["rest"]) & (F.col("a") < F.col("b")) & close("f", "g"),
    ).select("a", "b")
    second = connected_components(apart)
    return known.join(second, known["component"] == second["node"], "left").select(
        F.col("fingerprint").alias("node"), F.coalesce(second["component"], known["component"]).alias("component")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Documents linked by similar wording: ``doc_id, fingerprint, component_id``.

    One row per input row; other columns are ignored. A fingerprint is the
    bitwise majority over the XXH64 hashes (seed 42) of all runs of
    ``shingle`` words; texts without words (null, empty) have fingerprint zero
    and link like any other. Documents link at ``distance`` or fewer differing
    bits, and ``component_id`` is the smallest doc_id that links reach (null
    only where all of them are null).
    """
    spark = docs.sparkSession
    prints = materialize(spark, fingerprints(docs, shingle))
    distinct = materialize(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = materialize(spark, fingerprint_components(distinct.select("fingerprint"), distance))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    member = materialize(spark, member)
    smallest = materialize(spark, member.groupBy("component").agg(F.min("first").alias("component_id")))
    named = materialize(spark, member.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Columns are those of ``docs``. Rows without a doc_id are kept.
    """
    groups = near_duplicates(docs, shingle, distance)
    gone = materialize(docs.sparkSession, groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

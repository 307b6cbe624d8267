"""Exact duplicate documents by naming blocks of text with integers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonepulse.llm.tables import lower_ascii, read_table
from zonepulse.session import materialize

BLOCK_BYTES = 1 << 14


def _hash_bits(key: Column) -> Column:
    return F.xxhash64(key)


def name_values(items: DataFrame, key: str, bucket=_hash_bits) -> DataFrame:
    """Replace the column ``key`` by integers ``bucket, rank`` that only equal values share.

    A value's bucket is a hash. Where different values meet in a bucket (its
    smallest and largest differ), the bucket's distinct values are sorted and
    numbered, so names never collide. Copies are combined before the shuffle.
    """
    spark = items.sparkSession
    items = items.withColumn("bucket", bucket(F.col(key)))
    mixed = materialize(
        spark,
        items.groupBy("bucket")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("bucket"),
    )
    if mixed.isEmpty():
        return items.withColumn("rank", F.lit(1)).drop(key)
    ranked = materialize(
        spark,
        items.join(mixed, "bucket", "left_semi")
        .select("bucket", key)
        .distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy(key))),
    )
    return (
        items.join(ranked, ["bucket", key], "left").withColumn("rank", F.coalesce("rank", F.lit(1))).drop(key)
    )


def document_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket=_hash_bits) -> DataFrame:
    """Which documents have the same text, A-Z lower-cased, and which of them stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row; other columns are ignored. Of equal texts the largest doc_id
    stays. Null counts as empty text. Rows that repeat both doc_id and text all
    count in ``group_size``, and all are marked kept or dropped alike; a group
    whose doc_ids are all null has a null ``keep_id`` and is kept.

    Texts are cut into blocks of ``block_bytes`` and equal blocks get equal
    integer names. Adjacent pairs of names are then named the same way until
    one name is left per document. Names are exact: sorting settles every hash
    collision. After the first step only integers are shuffled.
    """
    spark = docs.sparkSession
    body = F.col("body")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", lower_ascii(F.col("text")).alias("norm")
    ).select("row", "doc_id", F.sha2("norm", 256).alias("text_sha256"), F.col("norm").cast("binary").alias("body"))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length(body) / block_bytes).cast("int") - 1)
    blocks = texts.select(
        "row",
        "doc_id",
        "text_sha256",
        (last + 1).alias("n"),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * block_bytes + 1, F.lit(block_bytes)))
        ).alias("at", "block"),
    )
    names = materialize(spark, name_values(blocks, "block", bucket))
    levels = math.ceil(math.log2(names.agg(F.max("n")).first()[0] or 1))
    done = []
    for level in range(levels + 1):
        done.append(names.where("n = 1").select("row", "doc_id", "text_sha256", F.lit(level).alias("level"), "bucket", "rank"))
        if level == levels:
            break
        side = F.struct("bucket", "rank")
        pairs = (
            names.where("n > 1")
            .groupBy("row", "doc_id", "text_sha256", ((F.col("n") + 1) / 2).cast("int").alias("n"), (F.col("at") / 2).cast("int").alias("at"))
            .agg(F.max(F.when(F.col("at") % 2 == 0, side)).alias("left"), F.max(F.when(F.col("at") % 2 == 1, side)).alias("right"))
        )
        # An odd last name has no partner; rank 0, which no name has, stands in for it.
        no_name = F.struct(F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("rank"))
        pairs = pairs.select(
            "row", "doc_id", "text_sha256", "n", "at", F.struct("left", F.coalesce("right", no_name).alias("right")).alias("pair")
        )
        names = materialize(spark, name_values(pairs, "pair", bucket))
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    identity = ["level", "bucket", "rank"]
    groups = materialize(
        spark, identities.groupBy(*identity).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return identities.join(groups, identity).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts, one row with the largest doc_id stays.

    Columns are those of ``docs``. Where the staying row itself occurs several
    times (same doc_id and text), one of them stays.
    """
    spark = docs.sparkSession
    groups = materialize(spark, document_groups(docs).where("kept"))
    keepers = materialize(
        spark, groups.groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha")).agg(F.count("*").alias("rows"))
    )
    held = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.sha2(lower_ascii(F.col("doc.text")), 256) == F.col("sha"))
    found = held.join(keepers, same)
    repeated = found.where("rows > 1").groupBy("id", "sha").agg(F.first("doc").alias("doc"))
    return found.where("rows = 1").select("doc.*").unionByName(repeated.select("doc.*"))


def exact_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group and its normalised text's SHA-256."""
    return document_groups(read_table(spark, root, "documents"))

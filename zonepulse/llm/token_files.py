"""Writing a corpus as files of compressed token ids, and reading it back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonepulse.llm.tables import read_table
from zonepulse.llm.token_coder import decode_block, encode_block
from zonepulse.llm.tokenizing import load_tokenizer, tokenizer_path
from zonepulse.llm.words import binary_array, slices
from zonepulse.session import scratch_path

BLOCK_IDS = 1 << 22
FILE_COLUMNS = "part int, block int, ids_before long, doc_ids array<long>, sizes array<int>, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, close it with ``end_id`` and store all ids under ``path`` by ascending doc_id.

    Each row of the files is a block of whole documents with about
    ``block_ids`` ids (a longer document has a block of its own): their doc_ids
    and sizes, how many ids precede the block in its part, and the payload of
    ``encode_block``. Parts are numbered in doc_id order. Null texts count as
    empty; rows without a doc_id come first; rows that repeat a doc_id lie next
    to each other. Spark commits the files, so a lost executor leaves none half-written.
    """

    def store(batches):
        model = load_tokenizer(tokenizer)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, sizes, ids, held = [], [], [], 0

        def flush():
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "block": pa.array([block], pa.int32()),
                    "ids_before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([np.concatenate(sizes)], pa.list_(pa.int32())),
                    "payload": pa.array([encode_block(np.concatenate(ids))], pa.binary()),
                }
            )

        for rows in slices(batches):
            found, bounds = model.encode(rows.column("text"), end_id)
            names.append(rows.column("doc_id"))
            sizes.append(np.diff(bounds).astype(np.int32))
            ids.append(found)
            held += len(found)
            if held >= block_ids:
                yield flush()
                block, before, held = block + 1, before + held, 0
                names, sizes, ids = [], [], []
        if held:
            yield flush()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(store, FILE_COLUMNS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. A damaged block raises an error.
    """

    def load(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = one["sizes"].values.to_numpy().astype(np.int64)
                ids = decode_block(one["payload"].as_py()).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), one["part"].as_py(), np.int32)),
                        one["doc_ids"].values,
                        pa.array(one["ids_before"].as_py() + bounds[:-1]),
                        binary_array(ids.view(np.uint8), bounds * 4),
                    ],
                    names=["part", "doc_id", "start", "ids"],
                )

    stored = spark.read.schema(FILE_COLUMNS).parquet(path)
    totals = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row per file part, so the running sum is small whatever the corpus holds.
    earlier = totals.select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")
    )
    documents = stored.mapInArrow(load, "part int, doc_id long, start long, ids binary")
    return documents.join(F.broadcast(earlier), "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "ids")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, and report from them each document's place, length and CRC-32."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

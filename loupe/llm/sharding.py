"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Groups of equal texts stay together. Each task differences its own block of
groups into one partial partition of the shards. The partial partitions are
differenced alike, level by level, so no task or driver step grows with the corpus.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import number_rows, read_corpus, stored


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of part sums) into one.

    The two with the largest spread are added, one sorted downwards and the
    other upwards, until one is left. Returns for each input row the final
    part of each of its columns.
    """
    n, k = parts.shape
    sums = {i: row for i, row in enumerate(parts)}
    heap = [(int(row.min() - row.max()), i) for i, row in sums.items()]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down, up = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        new = n + len(merges)
        sums[new] = row = sums.pop(a)[down] + sums.pop(b)[up]
        merges.append((new, a, down, b, up))
        heapq.heappush(heap, (int(row.min() - row.max()), new))
    place = np.empty((n + len(merges), k), np.int16)
    place[-1:] = np.arange(k)
    for new, a, down, b, up in reversed(merges):
        place[a, down] = place[new]
        place[b, up] = place[new]
    return place[:n]


def shard_by_bytes(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                   overhead: int = 16, groups_per_block: int = 20_000, blocks_at_once: int = 2_000) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes, equal texts together.

    A document's size is its UTF-8 length plus ``overhead``; a NULL text has
    no bytes and goes with the empty text. Only a group larger than a whole
    shard's fair share is cut, by the hash of the id, into parts below that
    share. NULL and repeated ids are dealt like any others. A group that outweighs
    a shard's part of its block (``groups_per_block`` groups) leaves its shard that much heavier.

    Returns id, size, text_crc32, shard and slot (the row's place in its shard).
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = stored(docs.select(F.col(f"`{id_col}`").alias("_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("_group")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // shards)
    # Fewer groups than shards can exceed a share, so this table is safe to broadcast.
    large = (rows.groupBy("_group").agg(F.sum("size").alias("_bytes")).where(F.col("_bytes") > share)
             .select("_group", F.ceil(F.col("_bytes") * 4 / share).alias("_cuts")))
    rows = (rows.join(F.broadcast(large), "_group", "left")
            .withColumn("_part", F.coalesce(F.pmod(F.xxhash64("_id"), "_cuts"), F.lit(0))).drop("_cuts"))
    units = rows.groupBy("_group", "_part").agg(F.sum("size").alias("_bytes"))
    blocks = 1 + units.count() // groups_per_block
    block = F.pmod(F.xxhash64("_group", "_part"), F.lit(blocks)).cast("int").alias("_block")

    def difference_block(frame: pd.DataFrame) -> pd.DataFrame:
        single = np.zeros((len(frame), shards), np.int64)
        single[:, 0] = frame["_bytes"]
        return frame.assign(_column=difference(single)[:, 0].astype("int32"))

    placed = stored(units.select("*", block).groupBy("_block").applyInPandas(
        difference_block, "_group string, _part long, _bytes long, _block int, _column int"), "blocks")

    def difference_level(frame: pd.DataFrame) -> pd.DataFrame:
        names, at = np.unique(frame["_block"], return_inverse=True)
        parts = np.zeros((len(names), shards), np.int64)
        parts[at, frame["_column"]] = frame["_bytes"]
        return frame.assign(_to=difference(parts)[at, frame["_column"]].astype("int32"))

    while blocks > blocks_at_once:
        level = (placed.groupBy("_block", "_column").agg(F.sum("_bytes").alias("_bytes"))
                 .withColumn("_above", F.floor(F.col("_block") / blocks_at_once).cast("int")).groupBy("_above")
                 .applyInPandas(difference_level, "_block int, _column int, _bytes long, _above int, _to int"))
        placed = stored(placed.join(level.drop("_bytes"), ["_block", "_column"]).select(
            "_group", "_part", "_bytes", F.col("_above").alias("_block"), F.col("_to").alias("_column")), "blocks")
        blocks = -(-blocks // blocks_at_once)
    sums = np.zeros((blocks, shards), np.int64)
    for b, column, size in placed.groupBy("_block", "_column").agg(F.sum("_bytes")).toLocalIterator():
        sums[b, column] = size
    final = difference(sums)
    shard_of = spark.createDataFrame(
        pd.DataFrame({"_block": np.repeat(np.arange(blocks, dtype="int32"), shards),
                      "_column": np.tile(np.arange(shards, dtype="int32"), blocks),
                      "shard": final.ravel().astype("int32")}))
    dealt = placed.join(shard_of, ["_block", "_column"]).select("_group", "_part", "shard")
    sharded = stored(rows.join(dealt, ["_group", "_part"])
                     .select(F.col("_id"), "size", "text_crc32", "shard"), "sharded")
    return (number_rows(sharded, "shard", ["_id", "text_crc32"], "slot")
            .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    found = shard_by_bytes(read_corpus(spark, data_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))

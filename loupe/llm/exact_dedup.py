"""Exact duplicate removal that survives groups holding much of the corpus.

Copies are combined in three steps: inside each input task (Spark's partial
aggregation), then among tasks with the same salt, then among the salts. Every
step groups by the digest *and* the whole text, so a digest collision never
merges two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus, stored


def _combined(rows: DataFrame, first: list[Column], then: list[Column], salts: int) -> DataFrame:
    salted = rows.withColumn("_salt", F.spark_partition_id() % salts)
    local = salted.groupBy("_digest", "_text", "_salt").agg(*first)
    return local.groupBy("_digest", "_text").agg(*then)


def _keyed(docs: DataFrame, text: str, digest) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(digest(whole).alias("_digest"), whole.alias("_text"),
                       *[F.col(f"`{c}`") for c in docs.columns if c != text])


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16, digest=sha256) -> DataFrame:
    """One row per input row: its group of equal texts and whether it stays.

    Of equal texts the row with the largest id stays. A NULL text counts as
    empty; a NULL id loses to any other, and a group without ids keeps NULL.
    Rows that repeat an id and its text all say ``kept``; use
    ``drop_exact_duplicates`` to be left with a single row.

    Returns id, keep_id, group_size, kept and digest (SHA-256 unless changed).
    """
    rows = _keyed(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_t")), "_t", digest)
    texts = _combined(rows, [F.max("_id").alias("_id"), F.count("*").alias("_n")],
                      [F.max("_id").alias("keep_id"), F.sum("_n").alias("group_size")], salts)
    # Most digests name one text; only for the others must the text itself pick the group.
    groups = stored(texts.groupBy("_digest").agg(
        F.count("*").alias("_texts"), F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size")), "text_groups")
    clashing = groups.where("_texts > 1").select("_digest")
    result = rows.select("_id", "_digest").join(groups.where("_texts = 1").drop("_texts"), "_digest")
    columns = ["_id", "keep_id", "group_size", "_digest"]
    if not clashing.isEmpty():
        rest = rows.join(clashing, "_digest", "left_semi")
        again = texts.join(clashing, "_digest", "left_semi")
        result = result.select(columns).unionByName(
            rest.join(again, ["_digest", "_text"]).select(columns))
    return result.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                         F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.col("_digest").alias("digest"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          salts: int = 16) -> DataFrame:
    """``docs`` with one row per text: the one with the largest id.

    Whole rows travel with the text through the combining steps, so no join
    follows. Rows equal in id and text are told apart by their other columns.
    A NULL text forms a group with the empty text and is returned as it was.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    row = F.struct(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").isNotNull().alias("given"),
                   *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = _keyed(docs.select(F.col(f"`{text_col}`").alias("_t"), row.alias("_row")), "_t", sha256)
    best = F.max("_row").alias("_row")
    kept = _combined(rows, [best], [best], salts)
    back = {id_col: F.col("_row.id"), text_col: F.when(F.col("_row.given"), F.col("_text"))}
    back |= {c: F.col(f"_row.c{i}") for i, c in enumerate(others)}
    return kept.select(*[back[c].alias(c) for c in docs.columns])


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over all documents, one row per document."""
    found = exact_duplicates(read_corpus(spark, data_dir))
    return found.withColumnRenamed("digest", "text_sha256")

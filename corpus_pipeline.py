"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage
before it kept, and is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm import decontaminate, exact_dedup, language_id, packing, simhash
from loupe.llm.tables import read_corpus, stored, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told because they hold no letter.

    Without any labelled text to learn from, all documents with a letter stay.
    """
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = unused_name(docs, "_found")
    known = docs.withColumn(found, language_id.language_of(F.col("text"), model)["lang"])
    return known.where(F.col(found) != language_id.UNDETERMINED).drop(found)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and place it in sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [("language", keep_known_languages), ("exact duplicates", keep_one_copy),
          ("near duplicates", keep_one_of_similar), ("benchmark", keep_clear_of_benchmark), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

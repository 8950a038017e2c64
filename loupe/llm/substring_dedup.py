"""Removal of passages that occur earlier in the corpus.

Winnowing picks the same anchor, the smallest hash of a few words, in every
copy of a window. Documents whose anchors meet are extended from there: all
windows of words around a shared anchor are compared, and adjoining repeated
windows merge into maximal repeats. Equal items inside one block of texts are
combined there, so a passage that much of the corpus shares is sent on
once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus

_ANCHOR = 8  # words hashed into an anchor
_BLOCK_BYTES = 4_000_000


def _word_hashes(text: str) -> np.ndarray:
    from xxhash import xxh64_intdigest
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _mix(a: np.ndarray, b: np.ndarray, salt: int) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(salt)) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _spans(level: np.ndarray, words: int, salt: int = 1) -> np.ndarray:
    """A hash of every run of ``words`` consecutive entries, built from runs of half the length."""
    have = 1
    while have < words:
        step = min(have, words - have)
        level = _mix(level[:len(level) - step], level[step:], salt + have)
        have += step
    return level


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor hashes of a text, and for every window the place of its anchor."""
    grams = _spans(words, _ANCHOR)
    place = np.arange(len(grams), dtype=np.uint64)
    least = grams & np.uint64(0xFFFFFFFF00000000) | place
    have, want = 1, window - _ANCHOR + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    return grams, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in blocks of bounded size, by id, each id once; a NULL text is empty."""
    for batch in batches:
        block, size = {}, 0
        for i in range(batch.num_rows):
            doc_id, text, *more = (column[i].as_py() for column in batch.columns)
            block[doc_id] = (doc_id, text or "", *more)
            size += len(text or "")
            if size >= _BLOCK_BYTES or i == batch.num_rows - 1:
                yield [block[k] for k in sorted(block)]
                block, size = {}, 0


#: Of a code within a block: its only row; the first of several; a later one.
_ALONE, _FIRST, _AGAIN = 0, 1, 2


def _combined(found: list[tuple], ids: pa.Array) -> pa.RecordBatch:
    """The rows (document, codes, places) of a block, with what the block alone tells about them.

    A row that repeats an earlier one needs no company any more, so its code
    is scattered; a code thus leaves the block in one row at most.
    """
    code = np.concatenate([c for _, c, _ in found] or [np.array([], np.uint64)])
    at = np.concatenate([a for _, _, a in found] or [np.array([], np.int64)])
    order = np.repeat(np.array([i for i, _, _ in found], np.int64), [len(a) for _, _, a in found])
    ranked = np.lexsort((at, order, code))
    equal = code[ranked[1:]] == code[ranked[:-1]]
    state = np.full(len(code), _ALONE, np.int32)
    state[ranked[:-1][equal]] = _FIRST
    state[ranked[1:][equal]] = _AGAIN
    again = state == _AGAIN
    code[again] = _mix(code[again], np.flatnonzero(again).astype(np.uint64), 5)
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), ids.take(pa.array(order)), pa.array(at), pa.array(state)],
                                      names=["code", "_id", "at", "state"])


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """Where windows start that also start earlier, for documents in columns _id and _text.

    Returns _id and ``repeats``, the sorted places.
    """
    schema = f"code long, _id {rows.schema['_id'].dataType.simpleString()}, at long, state int"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks([batch]):
                found = []
                for i, (_, text) in enumerate(block):
                    words = _word_hashes(text)
                    if len(words) >= window:
                        grams, place = _anchors(words, window)
                        place = np.unique(place)
                        found.append((i, grams[place], place))
                yield _combined(found, pa.array([r[0] for r in block], batch.schema.field(0).type))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks([batch]):
                found = []
                for i, (_, text, shared) in enumerate(block):
                    words = _word_hashes(text)
                    start = np.flatnonzero(np.isin(_anchors(words, window)[1], shared))
                    found.append((i, _spans(words, window, 77)[start], start))
                yield _combined(found, pa.array([r[0] for r in block], batch.schema.field(0).type))

    met = F.count("*").over(Window.partitionBy("code"))
    shared = (rows.mapInArrow(anchors, schema).withColumn("_met", met).where(f"state > {_ALONE} or _met > 1")
              .groupBy("_id").agg(F.collect_set("at").alias("_shared")))
    first = F.rank().over(Window.partitionBy("code").orderBy("_id", "at"))
    return (rows.join(shared, "_id").select("_id", "_text", "_shared").mapInArrow(windows, schema)
            .withColumn("_rank", first).where(f"state = {_AGAIN} or _rank > 1")
            .groupBy("_id").agg(F.sort_array(F.collect_set("at")).alias("repeats")))


def _without(text: str | None, repeats: np.ndarray | None, window: int) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "replace").split()
    at = np.array([], np.int64) if repeats is None else np.asarray(repeats, np.int64)
    edge = np.zeros(len(words) + window + 1, np.int64)
    at = at[at < len(words)]
    edge[at] += 1
    edge[at + window] -= 1
    gone = np.cumsum(edge)[:len(words)] > 0
    if len(at):
        words = [w for w, g in zip(words, gone.tolist()) if not g]
    return len(gone), int(gone.sum()), b" ".join(words).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or further to the left in
    the same one. Words are parted by ASCII white space. A NULL text has none.
    An id names one text: rows repeated as a whole get the same result and
    don't repeat each other. Rows without id keep all their words and count
    for no other row. Windows are compared by 64-bit hashes.

    Returns id, n_words, n_removed and rest, the words left joined by spaces.
    """
    if window < _ANCHOR:
        raise ValueError(f"a window has {_ANCHOR} words at least")
    every = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    rows = every.where("_id is not null")

    @F.pandas_udf("n_words long, n_removed long, rest string")
    def rest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, r, window) for t, r in zip(texts, repeats)],
                            columns=["n_words", "n_removed", "rest"])

    # The same rows meet both joins, so Spark shuffles the texts only once.
    known = rows.join(repeated_windows(rows, window), "_id", "left").select("_id", "_text", "repeats")
    unknown = every.where("_id is null").select("_id", "_text", F.lit(None).cast("array<bigint>").alias("repeats"))
    return (known.unionByName(unknown).select("_id", rest("_text", "repeats").alias("_r"))
            .select(F.col("_id").alias(id_col), "_r.*"))


def deduplicated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, how many words repeat earlier passages, and a digest of the rest."""
    found = remove_repeats(read_corpus(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("rest", 256).alias("kept_sha256"))

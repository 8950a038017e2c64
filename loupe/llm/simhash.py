"""Near duplicates by SimHash fingerprints, found through the Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The
perfect binary Golay code puts every 23-bit word near some codewords: two
words that differ in at most two bits have one within distance four of both.
A fingerprint gets one key for each such codeword of a segment, joined with
two of the four half segments outside it. With up to four differing bits,
some segment holds at most two of them while two half segments outside it are
clean, so every pair within that distance shares a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.components import connected_components
from loupe.llm.tables import read_corpus, stored, unused_name

#: (first bit, bits) of the segments, and of the two halves of each.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HALVES = ((0, 11), (11, 11), (22, 11), (33, 10), (43, 11), (54, 10))
#: The most differing bits for which two fingerprints are sure to share a key.
MAX_BITS = 4

_GENERATOR = 0b110001110101  # of the [23, 12] Golay code


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _nearby_errors() -> np.ndarray:
    """For each remainder the patterns of at most four bits that lead to a codeword, -1 where fewer than six."""
    bit = [_remainder(1 << i) for i in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for n in range(5):
        for chosen in combinations(range(23), n):
            r = 0
            for i in chosen:
                r ^= bit[i]
            found[r].append(sum(1 << i for i in chosen))
    return np.array([x + [-1] * (6 - len(x)) for x in found])


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text as an unsigned 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 18):
        spans = zip(starts[at:min(n, at + (1 << 18))].tolist(), last[at:at + (1 << 18)].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, and for each key the position of its fingerprint."""
    errors = _nearby_errors()
    remainder = np.array([_remainder(w) for w in range(1 << 12)] + [_remainder(w << 12) for w in range(1 << 11)])
    cut = lambda span: (prints >> np.uint64(span[0]) & np.uint64((1 << span[1]) - 1)).astype(np.int64)
    halves = [cut(h) for h in HALVES]
    keys, rows = [], []
    for s, segment in enumerate(SEGMENTS):
        word = cut(segment)
        near = errors[remainder[word & 0xFFF] ^ remainder[(1 << 12) + (word >> 12)]]
        row, column = np.nonzero(near >= 0)
        index = (word[row] ^ near[row, column]) >> 11
        for p, (a, b) in enumerate(combinations([h for h in range(6) if h // 2 != s], 2)):
            keys.append(((s * 6 + p) << 40) | (index << 24) | (halves[a][row] << 11) | halves[b][row])
            rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _link(members: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members within ``bits`` of each other, one fewer than the members at most."""
    found = []
    while len(members) > 1:
        queue, members = [members[0]], members[1:]
        while queue and len(members):
            at = queue.pop()
            near = np.bitwise_count(members ^ at) <= bits
            if near.any():
                found.append((np.full(near.sum(), at), members[near]))
                queue.extend(members[near])
                members = members[~near]
    return found


def _links_by_key(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints of equal keys; the keys are sorted."""
    edge = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    size = np.diff(edge)
    found = []
    few = np.repeat(size <= 8, size)
    for shift in range(1, 8):
        a = np.flatnonzero((keys[:-shift] == keys[shift:]) & few[shift:])
        a = a[np.bitwise_count(prints[a] ^ prints[a + shift]) <= bits]
        found.append((prints[a], prints[a + shift]))
    for k in np.flatnonzero(size > 8):
        found += _link(np.unique(prints[edge[k]:edge[k + 1]]), bits)
    a, b = (np.concatenate(x) for x in zip(*found))
    pairs = np.unique(np.stack([a, b]), axis=1)
    return pairs[0], pairs[1]


def similar_prints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two fingerprints with at most ``bits`` differing bits.

    ``prints`` has distinct fingerprints in the long column ``print``. Within a
    key the links form a forest, so a large group of near copies yields
    about as many links as members, not one for each pair.
    """
    if bits > MAX_BITS:
        raise ValueError(f"keys are sure to meet for at most {MAX_BITS} differing bits")

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame["print"].to_numpy(np.int64)
            for at in range(0, len(own), 4_000):
                keys, rows = golay_keys(own[at:at + 4_000].view(np.uint64))
                yield pd.DataFrame({"key": keys, "print": own[at:at + 4_000][rows]})

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"key": np.array([], np.int64), "print": np.array([], np.int64)})
        for frame in frames:
            if frame.empty:
                continue
            held = pd.concat([held, frame])
            last = held["key"].to_numpy() == held["key"].iloc[-1]
            ready, held = held[~last], held[last]
            if len(ready):
                yield _frame(ready)
        if len(held):
            yield _frame(held)

    def _frame(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _links_by_key(rows["key"].to_numpy(), rows["print"].to_numpy().view(np.uint64), bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("print").mapInPandas(keyed, "key long, print long")
            .repartition("key").sortWithinPartitions("key")
            .mapInPandas(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document and the smallest id it reaches through similar ones.

    Fingerprints are compared once each, however many documents share them. A
    NULL text counts as empty; texts without words share fingerprint 0. A NULL
    id is never the smallest unless its whole component has none.

    Returns id, print (the fingerprint as a signed long), component_id and _key, a hash of the row's id and text.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    rows = stored(docs.select(F.col(f"`{id_col}`").alias("_id"), fingerprints(F.col(f"`{text_col}`")).alias("print"),
                              _row_key(id_col, text_col).alias("_key")), "prints")
    prints = stored(rows.groupBy("print").agg(F.min("_id").alias("_first")), "distinct_prints")
    groups = connected_components(similar_prints(prints, bits)).withColumnRenamed("node", "print")
    labelled = stored(prints.join(groups, "print", "left")
                      .withColumn("component", F.coalesce("component", "print")), "components")
    first = labelled.groupBy("component").agg(F.min("_first").alias("component_id"))
    return (rows.join(labelled.join(first, "component").select("print", "component_id"), "print")
            .select(F.col("_id").alias(id_col), "print", "component_id", "_key"))


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, four differing bits."""
    found = near_duplicates(read_corpus(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Rows without id stay, and so do rows that repeat the smallest id. Where texts share
    an id, each is judged by its own component.
    """
    found = near_duplicates(docs, shingle, bits, id_col, text_col)
    key = unused_name(docs, "_gone")
    gone = found.where(F.col(f"`{id_col}`") != F.col("component_id")).select(F.col("_key").alias(key))
    return docs.join(gone, _row_key(id_col, text_col) == F.col(key), "left_anti")

"""Compression of vectors to a few bytes by exact product quantization.

Vectors become integers and are cut into equal parts; each part is replaced by
the index of the nearest entry of its codebook. Codebooks are fitted by k-means
over all vectors. The parts are kept in flat blocks sorted along a Hilbert
curve, so that a block's points lie close together. Each block stores its
bounding box and its sum. In each round, distances between boxes and entries
leave a short list of entries for the whole block: if one is left, the block's sum
is all that is needed, and otherwise only the listed entries are compared.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus, stored

_LONGEST = 2 ** 63 - 1


def hilbert_order(points: np.ndarray, bits: int = 4) -> np.ndarray:
    """Order of the rows of ``points`` along a Hilbert curve through a grid of 2**bits steps a side."""
    width = points.shape[1]
    spot = points.astype(float)
    spot -= spot.min(axis=0)
    x = (spot / np.maximum(spot.max(axis=0), 1) * (2 ** bits - 1)).astype(np.uint8).T.copy()
    steps = [1 << b for b in range(bits - 1, 0, -1)]
    for q in steps:  # Skilling's transform of grid places into the bits of the curve's index
        for i in range(width):
            turned = x[i] & q != 0
            low = np.where(turned, q - 1, (x[0] ^ x[i]) & (q - 1)).astype(np.uint8)
            x[0] ^= low
            x[i] ^= np.where(turned, 0, low).astype(np.uint8)
    for i in range(1, width):
        x[i] ^= x[i - 1]
    last = x[-1].copy()
    for q in steps:
        x ^= np.where(last & q, q - 1, 0).astype(np.uint8)
    places = np.array([x >> b & 1 for b in range(bits - 1, -1, -1)]).reshape(bits * width, -1)
    keys = np.ascontiguousarray(np.packbits(places, axis=0).T)
    return np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")


class Blocks(NamedTuple):
    """One part of many vectors: points along the curve, where each came from, and boxes and sums by block."""
    points: np.ndarray
    order: np.ndarray
    size: int
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, size: int) -> Blocks:
        order = hilbert_order(points)
        points = points[order]
        starts = np.arange(0, len(points), size)
        wide = points.dtype if points.dtype == object else np.int64
        return cls(points, order.astype(np.int32), size, np.minimum.reduceat(points, starts),
                   np.maximum.reduceat(points, starts), np.add.reduceat(points.astype(wide), starts))


def _integers(values: np.ndarray) -> np.ndarray:
    """Whole floats as the smallest integers that hold them all, Python's own if need be."""
    kind = np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1)
    return np.array([[int(v) for v in row] for row in values], object) if kind == object else values.astype(kind)


def _exact(width: int, *arrays: np.ndarray) -> type:
    """A number type in which squared distances between the arrays' rows cannot overflow."""
    top = max(int(np.abs(a.astype(object) if a.dtype == object else a.astype(np.int64)).max(initial=0)) for a in arrays)
    return np.int64 if width * (2 * top + 1) ** 2 <= _LONGEST else object


def _short_lists(blocks: Blocks, book: np.ndarray, kind: type) -> np.ndarray:
    """Which entries can be nearest to some point of each block, ties included."""
    low, high = blocks.low.astype(kind)[:, None], blocks.high.astype(kind)[:, None]
    least = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(axis=2)
    most = (np.maximum(abs(book - low), abs(high - book)) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def _nearest(rows: np.ndarray, book: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((rows[:, None] - book[listed]) ** 2).sum(axis=2)
    best = distance.argmin(axis=1)
    return listed[best], distance[np.arange(len(rows)), best]


def entry_sums(blocks: Blocks, book: np.ndarray) -> np.ndarray:
    """For each entry the sum of the points nearest to it, and in a last column their number."""
    kind = _exact(book.shape[1], blocks.low, blocks.high, book)
    book = book.astype(kind)
    found = np.zeros((len(book), book.shape[1] + 1), object)
    for b, possible in enumerate(_short_lists(blocks, book, kind)):
        rows = blocks.points[b * blocks.size:(b + 1) * blocks.size]
        listed = np.flatnonzero(possible)
        if len(listed) == 1:
            found[listed[0], :-1] += blocks.sums[b]
            found[listed[0], -1] += len(rows)
            continue
        rows = rows.astype(kind)
        best, _ = _nearest(rows, book, listed)
        chosen = (best == listed[:, None]).astype(kind)
        found[listed, :-1] += chosen @ rows
        found[listed, -1] += chosen.sum(axis=1)
    return found


def assign(blocks: Blocks, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every point, in the vectors' own order."""
    kind = _exact(book.shape[1], blocks.low, blocks.high, book)
    book = book.astype(kind)
    entry, error = np.empty(len(blocks.points), np.uint8), np.empty(len(blocks.points), kind)
    for b, possible in enumerate(_short_lists(blocks, book, kind)):
        at = slice(b * blocks.size, (b + 1) * blocks.size)
        rows = blocks.order[at]
        entry[rows], error[rows] = _nearest(blocks.points[at].astype(kind), book, np.flatnonzero(possible))
    return entry, error


def _blocked(vectors: DataFrame, columns: Sequence[str], vector_col: str, parts: int, scale: int, size: int) -> DataFrame:
    """One row per Arrow batch: the other columns as arrays, and the blocks of each part."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(len(columns)).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                whole = _integers(np.floor(values.astype(float) * scale))
                held = pickle.dumps([Blocks.build(p, size) for p in np.split(whole, parts, axis=1)])
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(i))
                         for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([held])], names=[*names, "blocks"])

    names = [f"c{i}" for i in range(len(columns))]
    kinds = [vectors.schema[c].dataType.simpleString() for c in columns]
    return vectors.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{vector_col}`")).mapInArrow(
        build, ", ".join([*[f"{n} array<{k}>" for n, k in zip(names, kinds)], "blocks binary"]))


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carry: Sequence[str] = (),
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     block: int = 64) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    Components are multiplied by ``scale`` and rounded down. The first codebooks
    are the parts of the vectors with the smallest ids (NULL ids come last, and equal ids
    are ordered by their vectors); fewer vectors give fewer entries. Ties go
    to the lower index. All sums and distances are exact; only an error beyond the
    range of a long is given as the largest long. Left out are vectors that
    are NULL, hold NULL, NaN or an infinity, or differ in length from the first
    one. Repeated rows are each returned. An empty table gives no rows and no codebooks.

    Returns a stored table of id, the ``carry`` columns, code (two hexadecimal digits
    for each part) and error (the squared distance), and one array of integers per part.
    """
    v = F.col(f"`{vector_col}`")
    sound = vectors.where(v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(v) > 0))
    smallest = lambda rows, n: rows.orderBy(F.col(f"`{id_col}`").asc_nulls_last(), v).limit(n)
    width = [len(r[0]) for r in smallest(sound, 1).select(v).collect()]
    columns = [id_col, *carry]
    schema = ", ".join([*[f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns], "code string", "error long"])
    if not width:
        return vectors.sparkSession.createDataFrame([], schema), []
    if width[0] % parts:
        raise ValueError(f"vectors of {width[0]} components cannot be cut into {parts} equal parts")
    sound = sound.where(F.size(v) == width[0])
    first = [r[0] for r in smallest(sound, entries).select(v).collect()]
    whole = _integers(np.floor(np.array(first, float) * scale))
    books = [b.astype(object) for b in np.split(whole, parts, axis=1)]
    blocked = stored(_blocked(sound, columns, vector_col, parts, scale, block), "vector_blocks")

    def sums(row: tuple) -> np.ndarray:
        return np.array([entry_sums(b, book) for b, book in zip(pickle.loads(row[0]), books)], object)

    for _ in range(rounds):
        totals = blocked.select("blocks").rdd.map(sums).treeReduce(np.add)
        books = [np.array([[s // n for s in total] if n else old for (*total, n), old in zip(found, book)], object)
                 for found, book in zip(totals, books)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = [assign(b, book) for b, book in zip(pickle.loads(batch.column(len(columns))[i].as_py()), books)]
                digits = np.array([entry for entry, _ in found]).T.tobytes().hex()
                error = sum(e.astype(object) for _, e in found)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c)[i].values for c in range(len(columns))],
                     pa.array([digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)], pa.string()),
                     pa.array([min(e, _LONGEST) for e in error], pa.int64())], names=[*columns, "code", "error"])

    return stored(blocked.mapInArrow(encode, schema), "vector_codes"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each one and of its label."""
    codes, books = compress_vectors(read_corpus(spark, data_dir, "embeddings"), carry=["label"])
    # Stored, the totals have a known size, so that Spark can tell whether to broadcast them.
    totals = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

"""Fill-in-the-middle examples, assembled by a secondary sort.

A text is cut into prefix, middle and suffix, and the parts change places so
that a model learns to write the middle from both sides. Parts travel as pieces
of a bounded number of words, keyed by document and place in the output. Once
a partition is sorted by that key, outputs can be written or digested piece by
piece. Sorting the pieces once more, now by the part each one turns out to belong
to, rebuilds the texts, which proves that the transformation loses nothing.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.llm.tables import read_corpus

#: What stands before each part in the output.
MARKS = {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
#: The order of the parts in the output of each form.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_PARTS = {mark: i for i, mark in enumerate(MARKS.values())}
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Rates(NamedTuple):
    """Percentages of texts that are transformed, and of those that start with the suffix."""
    transformed: int = 50
    suffix_first: int = 80
    seed: int = 42


class Facts(NamedTuple):
    id: object
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def unit_ends(text: str) -> array:
    """Where each unit ends: a word with the white space before it, or white space that ends the text."""
    ends = array("q", (m.end() for m in _WORD.finditer(text)))
    if len(text) > (ends[-1] if ends else 0):
        ends.append(len(text))
    return ends


def arrange(doc_id, text: str, rates: Rates, chunk: int) -> tuple[Facts, Iterator[str]]:
    """Facts about a text's transformation, and its output in pieces of at most ``chunk`` units."""
    ends = unit_ends(text)
    n = len(ends)
    digest = hashlib.sha256(f"{rates.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    at = lambda unit: ends[unit - 1] if unit else 0
    pieces = lambda mark, first, last: (
        (mark if u == first else "") + text[at(u):at(min(u + chunk, last))] for u in range(first, max(last, first + 1), chunk))
    if not text or h3 % 100 >= rates.transformed or any(mark in text for mark in _PARTS):
        return Facts(doc_id, n, "plain", None, None), pieces("", 0, n)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    units = {"prefix": (0, a), "middle": (a, b), "suffix": (b, n)}
    form = "spm" if h4 % 100 < rates.suffix_first else "psm"
    return (Facts(doc_id, n, form, at(a), at(b) - at(a)),
            (piece for part in FORMS[form] for piece in pieces(MARKS[part], *units[part])))


def _by_document(key: tuple) -> int:
    return int.from_bytes(key[0][:4])


def sorted_pieces(docs: DataFrame, rates: Rates, chunk: int, id_col: str, text_col: str, partition_bytes: int = 1 << 29) -> RDD:
    """Pieces of all outputs, those of a document together and in order.

    Keys hold a digest of the row and the piece's place; the first piece brings the facts.
    """
    def emit(row: tuple) -> Iterator[tuple]:
        doc_id, text = row
        key = hashlib.blake2b(f"{doc_id!r}\0{text}".encode(), digest_size=16).digest()
        facts, pieces = arrange(doc_id, text, rates, chunk)
        return (((key, i), (piece, None if i else facts)) for i, piece in enumerate(pieces))

    texts = docs.select(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    # Adaptive execution doesn't size these partitions, so their number follows from the bytes to sort.
    size = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // partition_bytes)
    return texts.rdd.flatMap(emit).repartitionAndSortWithinPartitions(partitions, _by_document)


def _documents(pieces: Iterator[tuple]) -> Iterator[tuple[bytes, Iterator[tuple]]]:
    """The sorted pieces of each different row; each piece with the number of rows that sent it."""
    def merged(group: Iterator[tuple]) -> Iterator[tuple]:
        for key, same in groupby(group, key=lambda p: p[0]):
            _, value = next(same)
            yield key, value, 1 + sum(1 for _ in same)

    for document, group in groupby(pieces, key=lambda p: p[0][0]):
        yield document, merged(group)


def fill_in_middle(docs: DataFrame, rates: Rates = Rates(), chunk: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Transformed texts: id, n (units), form, prefix_chars, middle_chars and output.

    Where a text is cut, and its form, depend on its id and the seed alone. Empty texts
    and texts that hold a mark stay plain, and so do as many others as the rates
    say. A NULL text counts as empty and a NULL id as an empty id. Repeated
    rows are each returned, and other columns are ignored whatever their names.
    """
    def assemble(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in _documents(pieces):
            _, (first, facts), copies = next(group)
            output = "".join([first, *(piece for _, (piece, _), _ in group)])
            for _ in range(copies):
                yield *facts, output

    return _table(docs, sorted_pieces(docs, rates, chunk, id_col, text_col).mapPartitions(assemble), id_col, "output")


def digest_outputs(docs: DataFrame, rates: Rates = Rates(), chunk: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``fill_in_middle``, with SHA-256 digests of the output and of the text rebuilt from it.

    No output or text is ever whole in memory after it has been cut into pieces.
    """
    def digest(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for document, group in _documents(pieces):
            output, part = hashlib.sha256(), 0
            for (_, place), (piece, facts), copies in group:
                output.update(piece.encode())
                if facts:
                    known, times = facts, copies
                if known.form != "plain" and piece[:3] in _PARTS:
                    part, piece = _PARTS[piece[:3]], piece[3:]
                yield (document, part, place), piece
            yield (document, len(_PARTS), 0), (known, times, output.hexdigest())

    def rebuild(pieces: Iterator[tuple]) -> Iterator[tuple]:
        text = hashlib.sha256()
        for (_, part, _), piece in pieces:
            if part < len(_PARTS):
                text.update(piece.encode())
                continue
            facts, times, output = piece
            for _ in range(times):
                yield *facts, output, text.hexdigest()
            text = hashlib.sha256()

    pieces = sorted_pieces(docs, rates, chunk, id_col, text_col)
    # The documents keep their partitions, so this second sort moves nothing between tasks.
    again = pieces.mapPartitions(digest, preservesPartitioning=True).repartitionAndSortWithinPartitions(
        pieces.getNumPartitions(), _by_document)
    return _table(docs, again.mapPartitions(rebuild), id_col, "output_sha256", "restored_sha256")


def _table(docs: DataFrame, rows: RDD, id_col: str, *texts: str) -> DataFrame:
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
                           T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
                           T.StructField("middle_chars", T.LongType()), *[T.StructField(t, T.StringType()) for t in texts]])
    return docs.sparkSession.createDataFrame(rows, schema, verifySchema=False)


def restore(output: str, form: str) -> str:
    """The text from which ``output`` was made."""
    if form == "plain":
        return output
    parts = re.split("(" + "|".join(MARKS.values()) + ")", output)
    return "".join(text for _, text in sorted(zip(map(_PARTS.get, parts[1::2]), parts[2::2])))


def document_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form, output digest and rebuilt text's digest of every document."""
    return digest_outputs(read_corpus(spark, data_dir))

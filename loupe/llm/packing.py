"""Packing tokenized documents into fixed-length training sequences.

Only the number of pieces of each length reaches the driver, at most one
figure per possible length. From it the linear grouping scheme plans all
sequences: large lengths are rounded up within groups of equal cardinality,
configurations of the few rounded sizes are chosen, the true lengths take the
places of the rounded ones, and small pieces fill what is left by best fit.
Each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import number_rows, read_corpus, stored

#: The split pattern that belongs to the byte-level BPE vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(ranks_file: bytes, added: dict[str, int]):
    """Byte-pair encoder from the bytes of a file of ranks and the ids of added tokens."""
    import tiktoken
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def _load_tokenizer(description: str | None):
    """The same vocabulary in the slower tokenizers library, whose split has no limit on the length of a run."""
    from tokenizers import Tokenizer
    if description is None:
        raise ValueError("a text has too long a run of white space for the file of ranks alone; put the tokenizer's JSON file beside it")
    return Tokenizer.from_str(description)


def _description(vocabulary: str) -> str | None:
    """The JSON file beside the file of ranks, if there is one."""
    path = os.path.splitext(vocabulary)[0] + ".json"
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def added_tokens(description: str | None) -> dict[str, int]:
    """Ids of the tokens that stand for one literal each."""
    return {t["content"]: t["id"] for t in json.loads(description)["added_tokens"]} if description else {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    All pieces but the first are full. Every text is followed by ``end_id``;
    a NULL text is empty. The literal of an added token, such as
    ``<|endoftext|>``, becomes that token's one id. Returns id, piece, start,
    length and ids_crc32.
    """
    with open(vocabulary, "rb") as f:
        ranks_file = f.read()
    description = _description(vocabulary)
    added = added_tokens(description)
    source = docs.select(F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_t"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokenizer = load_encoder(ranks_file, added), None

        def encode(text: str) -> list[int]:
            nonlocal tokenizer
            try:
                return encoder.encode(text, allowed_special="all")
            except ValueError:  # a run of white space beyond what the split pattern can take
                tokenizer = tokenizer or _load_tokenizer(description)
                return tokenizer.encode(text, add_special_tokens=False).ids

        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = array("I", [*encode(text.as_py()), end_id]).tobytes()
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["_id", "piece", "start", "length", "ids_crc32"])

    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"_id {kind}, piece int, start long, length long, ids_crc32 long")


def _round_up(counts: dict[int, int], groups: int) -> dict[int, deque]:
    """Large lengths in groups of equal cardinality: rounded size to its true lengths, longest first."""
    each = -(-sum(counts.values()) // groups)
    rounded: dict[int, deque] = {}
    size = room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                size, room = length, each
            taken = min(left, room)
            rounded.setdefault(size, deque()).append([length, taken])
            left, room = left - taken, room - taken
    return rounded


def _companions(room: int, left: dict[int, int]) -> list[int]:
    """Sizes that together fill ``room`` best, the fewest of them."""
    sizes = [s for s in left if s <= room]
    if not sizes:
        return []
    reach, mask = [1], (1 << (room + 1)) - 1
    for _ in range(room // min(sizes)):
        reach.append(0)
        for s in sizes:
            reach[-1] |= reach[-2] << s & mask
    total, n = max((r.bit_length() - 1, -i) for i, r in enumerate(reach) if r)
    chosen, used = [], Counter()
    for i in range(-n, 0, -1):
        s = max((s for s in sizes if s <= total and reach[i - 1] >> (total - s) & 1), key=lambda s: (left[s] > used[s], s))
        total -= s
        if left[s] > used[s]:
            used[s] += 1
            chosen.append(s)
    return chosen


def _take(queue: deque, n: int) -> list[list[int]]:
    out = []
    while n:
        length, there = queue[0]
        taken = min(n, there)
        out.append([length, taken])
        n -= taken
        if taken == there:
            queue.popleft()
        else:
            queue[0][1] -= taken
    return out


def plan_sequences(counts: dict[int, int], capacity: int = 1024, groups: int = 256,
                   small: float = 1 / 8) -> list[tuple[int, Counter]]:
    """Runs of equal sequences: how many, and how many pieces of each length every one holds."""
    large = {s: n for s, n in counts.items() if small * capacity < s < capacity}
    runs = [(counts[capacity], Counter({capacity: 1}))] if counts.get(capacity) else []
    open_runs: list[tuple[int, int, int, Counter]] = []  # room left, serial number, how many, contents
    serial = 0

    def place(many: int, held: Counter) -> None:
        nonlocal serial
        serial += 1
        insort(open_runs, (capacity - sum(s * k for s, k in held.items()), serial, many, held))

    rounded = _round_up(large, groups)
    left = {size: sum(n for _, n in q) for size, q in rounded.items()}
    while left:
        biggest = max(left)
        left[biggest] -= 1
        configuration = [biggest, *_companions(capacity - biggest, {s: n for s, n in left.items() if n})]
        left[biggest] += 1
        many = min(left[s] // k for s, k in Counter(configuration).items())
        parts = [_take(rounded[s], many) for s in configuration]
        for s in configuration:
            left[s] -= many
        left = {s: n for s, n in left.items() if n}
        while parts[0]:  # true lengths in place of the rounded ones, equal sequences together
            same = min(p[0][1] for p in parts)
            place(same, Counter(p[0][0] for p in parts))
            for p in parts:
                p[0][1] -= same
                if not p[0][1]:
                    p.pop(0)
    for length in sorted((s for s in counts if s <= small * capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(open_runs, (length,))
            if at == len(open_runs):
                place(-(-n // (capacity // length)), Counter())
                continue
            room, _, many, held = open_runs.pop(at)
            each = min(room // length, n)
            filled = min(many, n // each)
            place(filled, held + Counter({length: each}))
            if many > filled:
                place(many - filled, held)
            n -= filled * each
    return runs + [(many, held) for _, _, many, held in open_runs if held]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    NULL ids and repeated rows are packed like any others; an empty table
    gives an empty result.

    Returns id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row per length
    places, sequence, next_rank = [], 0, Counter()
    for many, held in plan_sequences(counts, capacity):
        offset = 0
        for length, each in held.items():
            first = next_rank[length]
            next_rank[length] += many * each
            places.append((length, first, first + many * each, each, sequence, offset))
            offset += length * each
        sequence += many
    spark = docs.sparkSession
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _each long, _sequence long, _offset long")
    ranked = number_rows(pieces, "length", ["_id", "piece", "ids_crc32"], "_rank")
    inside = F.col("_rank") - F.col("_from")
    # The plan's size depends on the number of lengths only, so it may be broadcast.
    return (ranked.join(F.broadcast(plan), "length").where("_rank >= _from and _rank < _to")
            .select(F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset")))


def default_vocabulary() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return pack_documents(read_corpus(spark, data_dir), default_vocabulary())

"""Packing and sharding: exact round trips and balance."""

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest

from loupe.llm.packing import default_vocabulary, pack_documents, plan_sequences
from loupe.llm.sharding import difference, shard_by_bytes

TEXT = "doc_id long, text string"


@pytest.mark.parametrize("capacity, n", [(10, 1), (10, 500), (64, 40), (1024, 3), (1024, 20_000)])
def test_plan_places_every_length_once_and_wastes_little(capacity, n):
    rng = random.Random(n)
    lengths = [rng.randint(1, capacity) for _ in range(n)]
    plan = plan_sequences(dict(Counter(lengths)), capacity)
    placed = Counter()
    for many, held in plan:
        assert many > 0 and sum(s * k for s, k in held.items()) <= capacity
        for s, k in held.items():
            placed[s] += many * k
    assert placed == Counter(lengths)
    if n > 1000:
        assert sum(many for many, _ in plan) < 1.01 * sum(lengths) / capacity + 1


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["the", "Größe,", "it's", "  ", "\n", "x1"], k=rng.choice([3, 90, 900])))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "no id"), rows[0], (102, "word " * 40_000)]
    # Made-up texts that hold the literal of an added token.
    rows += [(103, "one<|endoftext|>two <|endoftext|>"), (104, "<|endoftext|>" * 200), (105, "<|endoftext| >")]
    # Runs of white space that are too long for the split pattern of the file of ranks.
    rows += [(106, "x" + " " * 1_000_000 + "y"), (107, "\n" * 1_100_000)]
    ids = {(i, t): array("I", tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in set(rows)}
    found = pack_documents(spark.createDataFrame(rows, TEXT), default_vocabulary(), capacity=128).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, t in rows for _ in range(-(-len(ids[i, t]) // 128)))
    texts = dict(rows)
    sequences = defaultdict(list)
    for r in found:
        own = ids[r.doc_id, texts[r.doc_id]]
        assert zlib.crc32(own[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert pack_documents(spark.createDataFrame([], TEXT), default_vocabulary()).count() == 0


def test_differencing_beats_dealing_by_size():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 10_000, 500)
    parts = np.zeros((500, 7), np.int64)
    parts[:, 0] = sizes
    place = difference(parts)[:, 0]
    sums = np.bincount(place, sizes, minlength=7)
    greedy = np.zeros(7)
    for s in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += s
    assert sums.sum() == sizes.sum() and np.ptp(sums) <= np.ptp(greedy)


def test_shards_are_level_whole_and_numbered(spark):
    rng = random.Random(6)
    rows = [(i, "é" * rng.randint(0, 400)) for i in range(900)] + [(1000 + i, "copy" * 9) for i in range(30)]
    rows += [(2000 + i, "hot text " * 30) for i in range(400)]  # more than a whole shard's share
    rows += [(None, "x"), (3000, None), rows[0]]
    found = shard_by_bytes(spark.createDataFrame(rows, TEXT), shards=8, groups_per_block=100).collect()
    assert len(found) == len(rows)
    sums, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for r in found:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        sums[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert len(sums) == 8 and max(sums.values()) < 1.1 * min(sums.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for t, h in homes.items() if not t.startswith("hot"))
    assert shard_by_bytes(spark.createDataFrame([], TEXT)).count() == 0


def test_shards_stay_balanced_over_several_levels_of_blocks(spark):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 400) + str(i)) for i in range(900)] + [(i, "copy " * 9) for i in range(900, 940)]
    found = shard_by_bytes(spark.createDataFrame(rows, TEXT), 5, groups_per_block=100, blocks_at_once=2).toPandas()
    assert sorted(found.doc_id) == list(range(940)) and found[found.doc_id >= 900].shard.nunique() == 1
    load = found.groupby("shard")["size"].sum()
    assert len(load) == 5 and load.max() - load.min() < 50

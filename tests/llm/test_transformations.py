"""Fill-in-the-middle round trips, and vector codes against a plain version with whole numbers."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from loupe.llm.fill_in_middle import Rates, digest_outputs, fill_in_middle, restore
from loupe.llm.vector_codes import compress_vectors, hilbert_order

TEXT = "doc_id long, text string, n int, _key string"


def odd_texts():
    """Made-up texts, with marks, NULLs, repeated rows, long white space and one very long text."""
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(["wörd ", "a", "\n\t", "\x0b", " x", "😀 "], k=rng.randint(0, 60)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \n "), (None, "no id at all"), (203, "holds a <M> mark"), (204, " " * 50_000 + "end"),
             (205, "long text " * 30_000), rows[4], rows[4], (4, "same id, other text")]
    return [(i, t, 7, "clash") for i, t in rows]


def transformed(doc_id, text, rates):
    """The definition in one go, for a single text."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{rates.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rates.transformed:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < rates.suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rates, chunk", [(Rates(), 1024), (Rates(100, 50, 7), 3)])
def test_fill_in_middle_equals_its_definition_and_restores_every_text(spark, rates, chunk):
    rows = odd_texts()
    docs = spark.createDataFrame(rows, TEXT).repartition(6)
    expected = [(i, *transformed(i, t or "", rates)) for i, t, *_ in rows]
    outputs = [tuple(r) for r in fill_in_middle(docs, rates, chunk).collect()]
    assert sorted(outputs, key=str) == sorted(expected, key=str)
    assert sorted(restore(r[5], r[2]) for r in outputs) == sorted(t or "" for _, t, *_ in rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = [tuple(r) for r in digest_outputs(docs, rates, chunk).collect()]
    assert sorted(digests, key=str) == sorted([(*e[:5], sha(e[5]), sha(t or "")) for e, (_, t, *_) in zip(expected, rows)], key=str)
    assert fill_in_middle(docs.limit(0)).count() == digest_outputs(docs.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    """K-means over Python's whole numbers, every point against every entry."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def near(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(part(v, p), e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in books[p]] for p in range(parts)]
        for _, v in kept:
            for p in range(parts):
                groups[p][near(v, p)[1]].append(part(v, p))
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups[p], books[p])] for p in range(parts)]
    found = [[near(v, p) for p in range(parts)] for _, v in kept]
    return [(i, "".join(f"{k:02x}" for _, k in f), min(sum(e for e, _ in f), 2 ** 63 - 1)) for (i, _), f in zip(kept, found)], books


@pytest.mark.parametrize("n, spread, huge", [(900, 0.1, []), (400, 0.0, []), (9, 1.0, []), (60, 1.0, [3e4, 2.5e9, -1e30])])
def test_vector_codes_equal_plain_k_means(spark, n, spread, huge):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(30)]
    rows = [(i * 3 % n, [float(np.float32(rng.gauss(c, spread))) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, [float(np.float32(x))] * 12) for i, x in enumerate(huge)]
    rows += [rows[5], (None, rows[6][1]), (-1, None), (-2, [None] * 12), (-3, [math.nan] * 12), (-4, [math.inf] * 12), (-5, [])]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, blocks string").repartition(3)
    codes, books = compress_vectors(vectors, parts=4, block=8)
    expected, plain_books = plain_codes(rows, 4, 16, 6)
    assert [b.tolist() for b in books] == plain_books
    assert sorted(map(str, (tuple(r) for r in codes.collect()))) == sorted(map(str, expected))


def test_vector_codes_of_an_empty_table(spark):
    codes, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert codes.count() == 0 and books == []


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    grid = np.array([(x, y, z) for x in range(16) for y in range(16) for z in range(16)])
    path = grid[hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()

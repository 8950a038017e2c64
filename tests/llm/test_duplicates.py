"""Exact, substring and near duplicates against brute force on small rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loupe.llm.components import connected_components
from loupe.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from loupe.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, similar_prints
from loupe.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string"


def odd_rows():
    """Made-up texts: NULLs, empty, copies, repeated rows, white space and one very long text."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 90)))) for i in range(40)]
    rows += [(50 + i, f"{rows[i][1]}\t{passage}\n{i} tail") for i in range(8)]
    rows += [(70 + i, rows[3][1]) for i in range(12)]
    rows += [(90, passage + " " + passage), (91, "a b " * 40), (92, " \n "), (93, ""), (94, None), (None, passage), (None, None)]
    rows += [(95, " ".join(rng.choices(words, k=30_000)))]
    return rows + [rows[1], rows[45]]


def same_length(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [None, same_length])
def test_exact_groups_compare_whole_texts_even_if_digests_clash(spark, digest):
    rows = odd_rows()
    options = {} if digest is None else {"digest": digest}
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), salts=3, **options).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    expected = []
    for ids in groups.values():
        best = max((i for i in ids if i is not None), default=None)
        expected += [(i, best, len(ids), i == best) for i in ids]
    assert sorted(map(str, (tuple(r)[:4] for r in found))) == sorted(map(str, expected))


def test_dropping_exact_copies_keeps_one_whole_row_per_text(spark):
    rows = [(i, t, f"note {i}", None) for i, t in odd_rows()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _digest int")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    got = {r.text or "": r.doc_id for r in kept.collect()}
    assert kept.count() == len(got) == len({t or "" for _, t in odd_rows()})
    assert got[odd_rows()[3][1]] == 81 and got[""] == 94
    assert all(r._id == f"note {r.doc_id}" for r in kept.collect())
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_duplicates(docs.limit(0)).count() == 0


def brute_repeats(rows, window):
    """Remaining words by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for i, t in sorted({r for r in rows if r[0] is not None}):
        words = (t or "").split()
        gone = set()
        for p in range(len(words) - window + 1):
            w = tuple(words[p:p + window])
            if w in seen:
                gone.update(range(p, p + window))
            seen.add(w)
        out[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    return out


def test_removed_passages_equal_those_of_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = remove_repeats(docs).collect()
    expected = brute_repeats(rows, 20)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, r.rest) == expected[r.doc_id], r.doc_id
    assert sorted(r.n_removed for r in found if r.doc_id is None) == [0, 0]
    assert sum(r.n_removed for r in found) > 500
    assert remove_repeats(docs.limit(0)).count() == 0


def brute_components(prints, bits):
    """Smallest member that each fingerprint reaches."""
    left, out = set(prints), {}
    while left:
        queue = [left.pop()]
        group = set(queue)
        while queue:
            at = queue.pop()
            near = {p for p in left if (p ^ at).bit_count() <= bits}
            left -= near
            group |= near
            queue += near
        out |= dict.fromkeys(group, frozenset(group))
    return out


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_similar_fingerprints_reach_each_other_as_in_brute_force(spark):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):  # chains and dense groups
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                at ^= 1 << bit
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    found = {r.node: r.component for r in connected_components(similar_prints(table)).collect()}
    expected = brute_components(prints, 4)
    for p in prints:
        smallest = min(map(signed, expected[p]))
        assert found.get(signed(p), signed(p)) == smallest


def test_fingerprint_matches_its_definition():
    import xxhash
    text = "The  Ünit\ttests The Ünit tests the Ünit"
    words = text.replace("T", "t").split()
    shingles = [" ".join(words[i:i + 4]).encode() for i in range(len(words) - 3)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("one two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_near_duplicates_of_odd_rows(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = brute_components({fingerprint(t, 4) for _, t in rows}, 4)
    first = {}
    for i, t in rows:
        if i is not None:
            for p in expected[fingerprint(t, 4)]:
                first[p] = min(i, first.get(p, i))
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == first.get(r.print % (1 << 64)) for r in found)
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect() if r.doc_id is not None]
    assert set(kept) == set(first.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_digest_is_that_of_the_text(spark):
    docs = spark.createDataFrame([(1, "é")], SCHEMA)
    assert exact_duplicates(docs).first().digest == hashlib.sha256("é".encode()).hexdigest()

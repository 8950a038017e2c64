"""Misspelt values against a comparison of all pairs."""

import random

import pytest

from loupe.operators.spelling import unify_spellings


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def usual_spellings(counts):
    rank = lambda s: (-counts[s], s.encode())
    better = {}
    for a in counts:
        alike = [b for b in counts if rank(b) < rank(a) and edit_distance(a, b) <= min(2, min(len(a), len(b)) // 4)]
        better[a] = min(alike, key=rank, default=a)
    out = {}
    for a in counts:
        end = a
        while better[end] != end:
            end = better[end]
        out[a] = end
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_usual_spellings_equal_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    names = ["verhnegorsk", "novolinsk", "münchen", "köln", "ab", "aba", "abab", "ababab", "zarechnyi bor", "x", "😀😀😀😀"]
    counts = {n: rng.randint(1, 40) for n in names}
    for _ in range(150):  # made-up typing errors, some on top of others
        text = list(rng.choice(list(counts)))
        at = rng.randrange(len(text))
        text[at:at + rng.choice([0, 1])] = rng.choice(["", "q", "ü"])
        counts.setdefault("".join(text) or "y", rng.randint(1, 5))
    rows = [(n,) for n, k in counts.items() for _ in range(k)] + [(None,), ("",)]
    found = unify_spellings(spark.createDataFrame(rows, "city string").repartition(5), "city").collect()
    assert {r.city: r.n for r in found} == counts
    assert {r.city: r.usual for r in found} == usual_spellings(counts)
    assert len(found) == len(counts)


def test_no_values_give_no_spellings(spark):
    assert unify_spellings(spark.createDataFrame([(None,), ("",)], "city string"), "city").count() == 0

"""Language-model scores: word frequencies by brute force, chances that add up to one, and gain on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loupe.llm.language_model import LanguageModel, Lexicon, Tokens, score_texts


def made_up_rows(n=700):
    """Sentences in which each word depends on the one before it, and odd rows."""
    rng = random.Random(11)
    after = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}
    rows = []
    for i in range(n):
        word, text = "w0", []
        for _ in range(rng.randint(0, 60)):
            word = rng.choice(after[word])
            text.append(word if rng.random() > 0.03 else f"Rare{rng.randrange(10 ** 6)}É")
        rows.append((i, rng.choice([" ", "\n", "\t  "]).join(text), "x"))
    return rows + [(9000, None, "x"), (9001, "", "x"), (9002, " \x0b ", "x"), (None, "w1 W2 w3", "x"), (9003, "w5 " * 200_000, "x"),
                   (9004, "never_seen_elsewhere " * 3, "x"), rows[4], rows[4]]


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores(spark, partitions):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(partitions)
    learn = F.col("doc_id") % 5 != 4
    found = score_texts(docs, learn).collect()
    assert len(found) == len(rows)
    tokens = lambda text: [w.lower() if w.isascii() else w.replace("R", "r") for w in (text or "").replace("\x0b", " ").split()] + [""]
    counts = Counter(w for i, t, _ in rows if i is not None and i % 5 != 4 for w in tokens(t))
    total, below = counts.total(), counts.total() + len(counts) + 1
    expected = []
    for i, t, _ in rows:
        words = tokens(t)
        expected.append((i, i is not None and i % 5 != 4, len(words), sum(counts[w] > 0 for w in words), total,
                         round(sum(math.log10((counts[w] + 1) / below) for w in words), 4)))
    assert sorted(((*r[:5], round(r.base_score, 4)) for r in found), key=str) == sorted(expected, key=str)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    held_out = [r for r in found if not r.learned and r.doc_id is not None]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_scores_without_text_to_learn_from_and_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_chances_of_all_words_add_up_to_one():
    words = [f"w{i}".encode() for i in range(40)]
    lexicon = Lexicon({w: i for i, w in enumerate(words)}, np.array([*range(50, 10, -1), 20]), 1300, 60, 30.0)
    model, rng = LanguageModel(lexicon, side=4, bits=6), np.random.default_rng(1)
    for layer in model.layers:
        layer.weights += rng.normal(size=layer.weights.shape).astype(np.float32)
    chance = lambda word: 10 ** model.logs(Tokens.read([b"w3 w9 " + word], lexicon))[2]
    outside = 10 ** model.logs(Tokens.read([b"w3 w9 other"], lexicon))[2]
    # Of the words outside the vocabulary, the lexicon lists some; the others share what is left.
    listed = sum(map(chance, words[model.kept:]))
    rest = outside * (1 - sum(range(50 - model.kept, 10, -1)) / (model.others + model.new))
    assert listed < outside
    assert sum(map(chance, words[:model.kept])) + listed + rest + chance(b"") == pytest.approx(1, abs=1e-4)


def test_tokens_after_the_same_words_share_one_context():
    words = [b"a", b"b"]
    lexicon = Lexicon({w: i for i, w in enumerate(words)}, np.array([50, 40, 10]), 100, 3, 1.0)
    tokens = Tokens.read([b"a b a b a b a b", b"a b"], lexicon)
    (places, steps), = LanguageModel(lexicon, side=2, bits=4).steps(tokens)
    assert sorted(places) == list(range(len(tokens.numbers)))
    for contexts, outcome in steps:
        assert contexts.times.sum() == len(outcome) == 12
    # At the start, after a first "a", after "a b" and after "b a".
    assert len(steps[0][0].times) == 4

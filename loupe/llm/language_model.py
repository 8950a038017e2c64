"""Scoring text by a hashed maximum-entropy language model.

The chance of each word depends on the words before it: the last one, the last
two together, and the one before the last by itself (a skip). Features share a table of
weights by hashing. A word is predicted in two steps, first its class, then
the word within the class, so that no softmax runs over the whole vocabulary.
All words outside the model's vocabulary are one outcome of it, shared out among them by
how often the corpus has each. Words that were never seen share what new words deserve,
so every text has a chance above zero.

Training is synchronous: in each round the tasks sum observed and expected feature
counts over a share of the texts, and the weights move by what all tasks found
together. The weights do not depend on how the texts are partitioned.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Lexicon(NamedTuple):
    """Common words by how often they were learned; two further numbers stand for the end and for any other word."""
    numbers: dict[bytes, int]
    learned: np.ndarray  # occurrences in the training texts, those of the end in the last place
    tokens: int  # in the training texts, ends included
    distinct: int
    unseen: float  # how many more words there may be

    @property
    def end(self) -> int:
        return len(self.numbers)

    @property
    def other(self) -> int:
        return len(self.numbers) + 1


class Tokens(NamedTuple):
    """Several texts in a row: words (empty for the end of a text), their numbers, and where each text starts."""
    words: list[bytes]
    numbers: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, texts: list[bytes | None], lexicon: Lexicon) -> Tokens:
        words, starts = [], []
        for text in texts:
            starts.append(len(words))
            # For bytes, lower() changes A-Z only, and split() splits at spaces, tabs and line ends only.
            words += (text or b"").lower().split()
            words.append(b"")
        numbers = np.fromiter(map(lexicon.numbers.get, words, repeat(lexicon.other)), np.int32, len(words))
        starts = np.array(starts, np.int64)
        numbers[np.append(starts[1:], len(words)) - 1] = lexicon.end
        return cls(words, numbers, starts)

    def before(self, end: int) -> list[np.ndarray]:
        """For each token the numbers of the last word and of the one before it, counted from 1."""
        place = np.arange(len(self.numbers)) - np.repeat(self.starts, np.diff(self.starts, append=len(self.numbers)))
        return [np.where(place >= k, np.roll(self.numbers, k), end).astype(np.uint32) + np.uint32(1) for k in (1, 2)]


def _features(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Three hashes for each context: the last word, the last two, and, skipping one, the word two back."""
    return np.stack([one * np.uint32(0x9E3779B1), one * np.uint32(0x85EBCA6B) + two * np.uint32(0xC2B2AE35),
                     two * np.uint32(0x27D4EB2F)], axis=1)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return first, np.diff(first, append=len(keys))


def _groups(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[slice, list[bytes | None]]]:
    """Texts in runs of about ``most`` bytes, so that the lists of words stay small."""
    texts = texts.cast(pa.binary())
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        after = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most)))
        yield slice(at, after), texts.slice(at, after - at).to_pylist()
        at = after


def _add_rows(sums: np.ndarray, rows: np.ndarray, values: np.ndarray, of: np.ndarray, few: int = 16) -> None:
    """``sums[rows] += values[of]`` where rows repeat, most a few times and some very often."""
    order = np.argsort(rows, kind="stable")
    rows, of = rows[order], of[order]
    first, times = _runs(rows)
    for k in range(few):
        some = first[times > k] + k
        sums[rows[some]] += values[of[some]]
    for at, n in zip(first[times > few].tolist(), times[times > few].tolist()):
        sums[rows[at]] += values[of[at + few:at + n]].sum(axis=0)


class Contexts(NamedTuple):
    """What tokens in a row are predicted from, once for each run of tokens that share it."""
    group: np.ndarray
    features: np.ndarray
    times: np.ndarray  # length of each run


class Softmax:
    """Chances of a few outcomes: a prior for each group, moved by one row of weights for each feature."""

    def __init__(self, prior: np.ndarray, bits: int):
        self.prior = np.log(prior / prior.sum(axis=1, keepdims=True)).astype(np.float32)
        self.bits = bits  # at most 16
        self.weights = np.zeros((1 << bits, prior.shape[1]), np.float32)

    def scores(self, group: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of weights of each context; each outcome's score, its exponential, and the sum of these."""
        mixed = (features ^ group.astype(np.uint32)[:, None] * np.uint32(0x9E3779B9)) * np.uint32(0x85EBCA77)
        rows = (mixed >> np.uint32(32 - self.bits)).astype(np.uint16)
        scores = self.prior[group]
        for column in rows.T:
            scores += self.weights[column]
        # Each round of learning moves a weight by less than one, so no exponential overflows.
        odds = np.exp(scores)
        return rows, scores, odds, odds @ np.ones(odds.shape[1], np.float32)

    def logs(self, contexts: Contexts, outcome: np.ndarray) -> np.ndarray:
        _, scores, _, total = self.scores(contexts.group, contexts.features)
        of = np.repeat(np.arange(len(total)), contexts.times)
        return scores[of, outcome] - np.log(total)[of]

    def count(self, contexts: Contexts, outcome: np.ndarray, found: np.ndarray) -> None:
        """Add the observed and expected outcomes of each row of weights to ``found``."""
        rows, _, odds, total = self.scores(contexts.group, contexts.features)
        seen = np.repeat(rows.astype(np.int64) * odds.shape[1], contexts.times, axis=0) + outcome[:, None]
        np.add.at(found[0].reshape(-1), seen.ravel(), np.float32(1))
        odds *= (contexts.times / total).astype(np.float32)[:, None]
        _add_rows(found[1], rows.ravel(), odds, np.repeat(np.arange(len(rows)), rows.shape[1]))

    def learn(self, found: np.ndarray, doubt: float = 2.0, pace: float = 0.6) -> None:
        """Move the weights towards equal observed and expected counts, the less the rarer the feature."""
        observed, expected = found
        self.weights += pace * (observed - expected) / (observed + expected + doubt)


class LanguageModel:
    """Two softmaxes: one for a word's class and one for the word in its class."""

    def __init__(self, lexicon: Lexicon, side: int = 64, bits: int = 13):
        self.lexicon, self.side = lexicon, side
        self.kept = min(side * side - 2, len(lexicon.numbers))
        # The most frequent words come first, then any other word, then the end.
        self.slots = np.full(lexicon.other + 1, self.kept, np.int64)
        self.slots[:self.kept] = np.arange(self.kept)
        self.slots[lexicon.end] = self.kept + 1
        prior = np.zeros(side * side)
        prior[:self.kept], prior[self.kept + 1] = lexicon.learned[:self.kept], lexicon.learned[-1]
        self.others = prior[self.kept] = lexicon.tokens - prior.sum()
        # A new word is as likely as it has been so far: once for each different word.
        self.new = max(1, lexicon.distinct - self.kept - 1)
        prior = prior.reshape(side, side) + 0.5
        self.layers = [Softmax(prior.sum(axis=1)[None], bits), Softmax(prior, bits)]

    def steps(self, tokens: Tokens, size: int = 8192) -> Iterator[tuple[np.ndarray, list[tuple[Contexts, np.ndarray]]]]:
        """For each block of tokens their places, and for both softmaxes the contexts and outcomes.

        Tokens are ordered by the words before them and by class, so that each context is worked out once a block.
        """
        one, two = tokens.before(self.lexicon.end)
        of, word = np.divmod(self.slots[tokens.numbers], self.side)
        # A word's number takes at most 26 bits and a class 12.
        keys = (one.astype(np.uint64) << np.uint64(26) | two) << np.uint64(12) | of.astype(np.uint64)
        order = np.argsort(keys)
        for at in range(0, len(order), size):
            block = order[at:at + size]
            steps = []
            for key, group, outcome in ((keys[block] >> np.uint64(12), np.zeros_like(block), of[block]), (keys[block], of[block], word[block])):
                first, times = _runs(key)
                steps.append((Contexts(group[first], _features(one[block[first]], two[block[first]]), times), outcome))
            yield block, steps

    def count(self, texts: list[bytes | None], found: list[np.ndarray]) -> None:
        """Add the observed and expected feature counts of both softmaxes to ``found``."""
        for _, steps in self.steps(Tokens.read(texts, self.lexicon)):
            for layer, sums, (contexts, outcome) in zip(self.layers, found, steps):
                layer.count(contexts, outcome, sums)

    def logs(self, tokens: Tokens) -> np.ndarray:
        """Chance of each token to base 10; where the lexicon lacks the word, that of any word outside the vocabulary."""
        logs = np.empty(len(tokens.numbers))
        for block, steps in self.steps(tokens):
            logs[block] = sum(layer.logs(contexts, outcome) for layer, (contexts, outcome) in zip(self.layers, steps))
        times = np.append(self.lexicon.learned, 0)[tokens.numbers]
        shared = (self.slots[tokens.numbers] == self.kept) & (tokens.numbers < self.lexicon.end)
        part = np.where(times > 0, times, self.new / self.lexicon.unseen) / (self.others + self.new)
        return logs / np.log(10) + np.where(shared, np.log10(part), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of the texts (columns _text, _learn): its occurrences in all texts, and in those to learn from."""
    # With all white space turned into spaces, texts are split at a single character, which is faster than by a pattern.
    words = F.split(F.translate("_text", _UPPER + "\t\n\v\f\r", _LOWER + " " * 5), " ")
    return (texts.select("_learn", F.explode(words).alias("word")).where("word <> ''")
            .groupBy("word").agg(F.count("*").alias("n"), F.count_if("_learn").alias("learned")))


def read_lexicon(counts: DataFrame, documents: int, most: int = 1 << 17) -> Lexicon:
    """The words that occur most often, at most ``most``, and the totals of all."""
    step = F.floor(F.log2("n") * 16).alias("step")
    below, bound = 0, None
    tokens = distinct = once = twice = 0
    # A word's frequency falls in one of a few hundred steps; only their sizes are collected.
    for row in sorted(counts.groupBy(step).agg(F.count("*").alias("words"), F.sum("learned").alias("learned"), *[
            F.count_if(c).alias(name) for name, c in (("distinct", F.col("learned") > 0), ("once", F.col("learned") == 1),
                                                      ("twice", F.col("learned") == 2))]).collect(), reverse=True):
        below += row.words
        bound = row.step if below <= most else bound
        tokens, distinct, once, twice = tokens + row.learned, distinct + row.distinct, once + row.once, twice + row.twice
    common = [] if bound is None else counts.where(step >= bound).select("word", "learned").collect()
    common.sort(key=lambda r: (-r.learned, r.word))
    return Lexicon({r.word.encode(): i for i, r in enumerate(common)}, np.array([*[r.learned for r in common], documents], np.int64),
                   tokens + documents, distinct + (documents > 0), max(1.0, once * (once - 1) / (2 * twice + 2)))  # Chao's estimate


def fit_model(texts: DataFrame, size: int, lexicon: Lexicon, rounds: int = 4, task_bytes: int = 1 << 28) -> LanguageModel:
    """Learn from all ``texts`` (columns _id and _text, of ``size`` bytes), a share of them in each round."""
    spark, model = texts.sparkSession, LanguageModel(lexicon)
    tasks = max(spark.sparkContext.defaultParallelism, size // task_bytes)  # each one returns a table of fixed size

    def added(a: list[np.ndarray] | None, b: list[np.ndarray] | None) -> list[np.ndarray] | None:
        return [x + y for x, y in zip(a, b)] if a and b else a or b

    for share in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current = sent.value
            found = [np.zeros((2, *layer.weights.shape), np.float32) for layer in current.layers]
            for batch in batches:
                for _, group in _groups(batch.column(0)):
                    current.count(group, found)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)])], names=["found"])

        rows = texts.where(F.pmod(F.xxhash64("_id", "_text"), F.lit(rounds)) == share).select("_text")
        found = rows.coalesce(tasks).mapInArrow(count, "found binary").rdd.map(lambda r: pickle.loads(r[0])).treeAggregate(None, added, added)
        for layer, sums in zip(model.layers, found or ()):
            layer.learn(sums)
        sent.unpersist()
    return model


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` holds.

    A-Z count as a-z. A text's tokens are its words, which white space parts, and one end; a NULL
    text is empty, and a NULL ``learn`` means no. Repeated rows are each scored and learned. With nothing
    to learn from, the model knows no word. An empty table gives an empty result.

    Returns id, learned, n_tokens, n_known (tokens that occur in the texts learned from), train_tokens,
    base_score (by word frequency alone, each count raised by one) and score, both as sums of log10.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"),
                        F.coalesce(learn, F.lit(False)).alias("_learn"))
    counts = stored(count_words(texts), "word_counts")
    teaching = texts.where("_learn")
    documents, size = teaching.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()
    lexicon = read_lexicon(counts, documents)
    model = fit_model(teaching, size, lexicon)
    sent, below = docs.sparkSession.sparkContext.broadcast(model), float(lexicon.tokens + lexicon.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        base = np.append(np.log10((model.lexicon.learned + 1) / below), 0)
        known = np.append(model.lexicon.learned > 0, False)
        for batch in batches:
            for at, group in _groups(batch.column(3)):
                tokens = Tokens.read(group, model.lexicon)
                logs = model.logs(tokens)
                total = lambda values: np.add.reduceat(values, tokens.starts)
                rare = tokens.numbers == model.lexicon.other
                words = pa.array(compress(tokens.words, rare.tolist()), pa.binary()).cast(pa.string())
                ends = pa.array(np.append(0, np.cumsum(total(rare.astype(np.int32)))).astype(np.int32))
                rows = batch.slice(at.start, len(group))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array(np.diff(tokens.starts, append=len(logs))), pa.array(total(known[tokens.numbers].astype(np.int64))),
                     pa.array(total(base[tokens.numbers])), pa.array(total(logs)), pa.ListArray.from_arrays(ends, words)],
                    names=["_row", "_id", "_learn", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = texts.schema["_id"].dataType.simpleString()
    scored = stored(texts.select(F.monotonically_increasing_id().alias("_row"), "_id", "_learn", "_text").mapInArrow(
        score, f"_row long, _id {kind}, _learn boolean, n_tokens long, n_known long, base_score double, score double, "
               "rare array<string>"), "text_scores")
    # Words too rare for the lexicon meet their counts in a join; no such word is frequent enough to be a hot key.
    times = F.when(F.col("learned") > 0, F.col("learned")).otherwise(model.new / lexicon.unseen)
    rare = (scored.select("_row", F.explode("rare").alias("word")).join(counts, "word").groupBy("_row").agg(
        F.count_if(F.col("learned") > 0).alias("_known"), F.sum(F.log10((F.col("learned") + 1) / below)).alias("_base"),
        F.sum(F.log10(times / float(model.others + model.new))).alias("_score")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(rare, "_row", "left").select(
        F.col("_id").alias(id_col), F.col("_learn").alias("learned"), "n_tokens", plus("n_known", "_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"), plus("base_score", "_base"), plus("score", "_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them, chosen by id; the rest is held out."""
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(read_corpus(spark, data_dir), ~kept_back)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

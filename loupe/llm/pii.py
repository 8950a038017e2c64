"""Personal data by patterns, completed by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The
random field then labels all words with a digit or an at sign. Words that
follow each other are linked, and so are distant words that repeat or resemble
each other; loopy belief propagation over these links lets a number that one
place shows to be a phone number count as one where its prefix is missing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus

KINDS = ("email", "ip", "card", "phone")
_OTHER = len(KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return sum(back[::2] + [d * 2 - 9 * (d > 4) for d in back[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of each kind, leftmost first and without overlap within a kind."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            found.append(Span(0, start, m.end()))
            free = m.end()
    found += [Span(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern in ((2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if 8 <= len(digits) <= 15 if kind == 3 else 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(kind, *m.span()))
    return found


def run_together(text: str) -> list[Span]:
    """Matches with too many digits for one number, such as a phone number right before a card number."""
    return [Span(kind, *m.span()) for kind, pattern, most in ((2, _CARD, 19), (3, _PHONE, 15))
            for m in pattern.finditer(text) if len(re.sub(r"[^0-9]", "", m[0])) > most]


class Graph(NamedTuple):
    """The marked words of a text: spans, shapes, labels from patterns (-1: none) and links."""
    words: list[tuple[int, int]]
    shapes: list[str]
    labels: np.ndarray
    next_to: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def build_graph(text: str, spans: Iterable[Span]) -> Graph:
    words, shapes, next_to, alike = [], [], [], []
    last, seen, forms = (-2, 0), {}, []
    for n, m in enumerate(_WORD.finditer(text)):
        word = m[0]
        if not _MARKED.search(word):
            continue
        bare = word.strip(".,;:!?\"'()[]")
        start = m.start() + word.find(bare)
        words.append((start, start + len(bare)))
        shapes.append(re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", lambda d: f"9{min(len(d[0]), 20)}", bare)))
        i = len(words) - 1
        if last == (n - 1, i - 1):
            next_to.append((i - 1, i))
        last = n, i
        # Each word is linked to the latest one like it: a chain, not all pairs.
        for form in {bare.lower(), re.sub(r"\W", "", bare.lower())}:
            if len(form) > 3:
                if form in seen and (seen[form], i) not in alike[-2:]:
                    alike.append((seen[form], i))
                seen[form] = i
                forms.append((form, i))
    labels = np.full(len(words), -1)
    order = np.array([w[0] for w in words])
    for span in spans:
        inside = slice(np.searchsorted(order, span.start, "left"), np.searchsorted(order, span.end, "left"))
        if inside.start and words[inside.start - 1][1] > span.start:
            inside = slice(inside.start - 1, inside.stop)
        labels[inside] = span.kind
    # Words without a label are also linked to the first labelled one like them, however far away it is.
    known = {form: i for form, i in reversed(forms) if labels[i] >= 0}
    far = {(min(known[form], i), max(known[form], i)) for form, i in forms if form in known and labels[i] < 0}
    alike += sorted(far.difference(alike))
    return Graph(words, shapes, labels, next_to, alike)


def label_counts(texts: Iterable[str]) -> Counter[tuple[str, str, int]]:
    """How often each word shape, and each label of a linked word, goes with each label."""
    counts = Counter()
    for text in texts:
        graph = build_graph(text, pattern_spans(text))
        labels = np.where(graph.labels < 0, _OTHER, graph.labels).tolist()
        clear = (graph.labels >= 0) | (build_graph(text, run_together(text)).labels < 0)
        counts.update(("shape", shape, label) for shape, label in compress(zip(graph.shapes, labels), clear))
        for factor, links in (("next", graph.next_to), ("alike", graph.alike)):
            counts.update((factor, str(labels[a]), labels[b]) for a, b in links if clear[a] and clear[b])
    return counts


class SkipChainField:
    """Potentials from label counts, each factor on its own (piecewise training).

    A word that no pattern labels counts as ordinary, unless it lies in numbers
    that run together: what those are is for the field to tell, so they teach nothing.
    """

    def __init__(self, counts: Mapping[tuple[str, str, int], int]):
        """``counts`` are those of :func:`label_counts`, summed over the texts to learn from."""
        n = _OTHER + 1
        shapes: dict[str, Counter] = defaultdict(Counter)
        following, alike, single = np.ones((n, n)), np.eye(n) * 20 + 0.5, np.ones(n)
        for (factor, value, label), count in counts.items():
            if factor == "shape":
                shapes[value][label] += count
                single[label] += count
            else:
                (following if factor == "next" else alike)[int(value), label] += count
        prior = single / single.sum()
        lift = lambda t: np.log(t / t.sum() / np.outer(t.sum(1), t.sum(0)) * t.sum() ** 2)
        self.following, self.alike = lift(following), lift(alike)
        self.unknown = np.log(prior)
        self.shapes = {s: np.log((np.array([c[k] for k in range(n)]) + prior) / (c.total() + 1)) for s, c in shapes.items()}

    def marginals(self, graph: Graph, settled: float = 0.001) -> np.ndarray:
        """Probability of each label for each word by loopy belief propagation.

        Messages are sent until none changes by more than ``settled``. From the thirtieth
        time on they change by less and less, so that those which swing to and fro settle too.
        """
        own = np.array([self.shapes.get(s, self.unknown) for s in graph.shapes])
        fixed = np.flatnonzero(graph.labels >= 0)
        own[fixed] = -30.0
        own[fixed, graph.labels[fixed]] = 0.0
        links = np.array(graph.next_to + graph.alike, np.int64).reshape(-1, 2)
        if len(links):
            forth = np.array([self.following] * len(graph.next_to) + [self.alike] * len(graph.alike))
            source, target = np.concatenate([links, links[:, ::-1]]).T
            factor = np.concatenate([forth, forth.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(links))
            messages = np.zeros((len(source), _OTHER + 1))
            change, sent_before, moved = 0.5, 0, np.inf
            while np.abs(moved).max() > settled:
                belief = own.copy()
                np.add.at(belief, target, messages)
                sent = factor + (belief[source] - messages[back])[:, :, None]
                new = np.logaddexp.reduce(sent, axis=1)
                moved = change * (new - new.max(axis=1, keepdims=True) - messages)
                messages += moved
                sent_before += 1
                change *= 0.8 if sent_before > 30 else 1
            np.add.at(own, target, messages)
        weight = np.exp(own - own.max(axis=1, keepdims=True))
        return weight / weight.sum(axis=1, keepdims=True)

    def spans(self, text: str, sure: float = 0.8) -> list[Span]:
        """Spans that the patterns miss: neighbouring words of one label form one span."""
        known = pattern_spans(text)
        graph = build_graph(text, known)
        if (graph.labels >= 0).all():
            return []
        chance, found, last = self.marginals(graph), [], -2
        joined = set(graph.next_to)
        for i in np.flatnonzero((graph.labels < 0) & (chance[:, :_OTHER].max(axis=1) > sure)).tolist():
            kind, (start, end) = int(chance[i].argmax()), graph.words[i]
            if last == i - 1 and found[-1].kind == kind and (last, i) in joined:
                found[-1] = Span(kind, found[-1].start, end)
            else:
                found.append(Span(kind, start, end))
            last = i
        return found


def fit_field(docs: DataFrame, text_col: str = "text", sample: int = 1000) -> SkipChainField:
    """Learn the potentials from ``sample`` different texts with a digit or an at sign.

    Those with the smallest hashes are taken, so the order of rows doesn't matter. Tasks count
    in them, and only the counts reach the driver.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("t")).where(F.col("t").rlike("[0-9@]")).withColumn("h", F.xxhash64("t"))
    last = texts.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(*key, n) for key, n in label_counts(frame["t"]).items()], columns=["factor", "value", "label", "n"])

    found = (texts.where(F.col("h") <= F.lit(last)).dropDuplicates(["h"]).mapInPandas(count, "factor string, value string, label int, n long")
             .groupBy("factor", "value", "label").agg(F.sum("n")).collect())
    return SkipChainField({(factor, value, label): n for factor, value, label, n in found})


def personal_data(text: Column, field: SkipChainField) -> Column:
    """Struct of two arrays of spans (kind, start, end) in code points: by pattern, and added by the field.

    A NULL text counts as empty.
    """
    def both(value: str | None) -> tuple[list, list]:
        if not value or not _MARKED.search(value):
            return [], []
        return [tuple(s) for s in sorted(pattern_spans(value))], [tuple(s) for s in sorted(field.spans(value))]

    span = "array<struct<kind:int,start:int,end:int>>"

    @F.pandas_udf(f"known {span}, added {span}")
    def found(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame([tuple(map(as_rows, both(t))) for t in texts], columns=["known", "added"])

    return found(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by pattern, and every span."""
    docs = read_corpus(spark, data_dir)
    found = docs.select("doc_id", personal_data(F.col("text"), fit_field(docs)).alias("p")).select("doc_id", "p.*")
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(told(F.col("known")), 256).alias("base_sha256"),
                        told(F.concat("known", "added")).alias("spans"))

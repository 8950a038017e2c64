"""Secret scanning with a trigram index in front of the regular expressions.

Each rule's regular expression yields a Boolean query over the trigrams that
every match must contain. The corpus is indexed for those trigrams, postings
are intersected, and only the documents left are searched with the rule. A
rule without such trigrams is searched for in every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus


class Rule(NamedTuple):
    kind: str
    pattern: str
    value_group: int = 0
    least: int = 0  # characters that the group must have


#: Kinds in the order in which they are reported at equal starts.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # It can only begin where a run of its characters does, which keeps long runs cheap.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
_GAP = "\0"


def _texts(parsed, most: int = 64) -> list[str]:
    """What a parsed pattern can match, in lower case, with a gap for anything open-ended."""
    texts = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            options = [chr(value).lower()]
        elif name == "SUBPATTERN":
            options = _texts(value[3], most)
        elif name == "BRANCH":
            options = [t for branch in value[1] for t in _texts(branch, most)]
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            options = sorted({chr(v).lower() for _, v in value})
        elif name.endswith("REPEAT"):
            inner = _texts(value[2], most)
            options = [_GAP] if value[0] == 0 and value[1] != 1 else inner if value[:2] == (1, 1) else \
                ["", *inner] if value[0] == 0 else [t + _GAP for t in inner]
        else:
            options = [""] if name == "AT" else [_GAP]
        texts = [a + b for a in texts for b in (options if len(texts) * len(options) <= most else [_GAP])]
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which one must hold for a match: sets of trigrams that all occur.

    The trigrams are in lower case. An empty list means that matches need no trigram.
    """
    clauses = set()
    for text in _texts(re._parser.parse(pattern)):
        clauses.add(frozenset(part[i:i + 3] for part in text.split(_GAP) for i in range(len(part) - 2)))
    return [] if frozenset() in clauses else [c for c in clauses if not any(other < c for other in clauses)]


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Kinds of secret that each document (columns _key, _text) may hold, by its trigrams."""
    clauses = [(r.kind, i, t, len(c)) for r in rules for i, c in enumerate(trigram_query(r.pattern)) for t in c]
    trigrams = sorted({c[2] for c in clauses})
    lower = docs.select("_key", F.lower("_text").alias("_lower"))
    present = F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams])
    postings = lower.select("_key", F.explode(F.array_compact(present)).alias("trigram")).distinct()
    query = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed long")
    return (postings.join(F.broadcast(query), "trigram")  # one row per trigram of the rules
            .groupBy("_key", "kind", "clause").agg(F.count("*").alias("n"), F.max("needed").alias("needed"))
            .where("n = needed").groupBy("_key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Non-overlapping matches from the left, as structs that sort by start and rule."""
    found, between = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern, -1)
    kind = "array<struct<start:int,rank:int,end:int,kind:string>>"

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], rule.pattern, rule.value_group) if rule.value_group else pair["match"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(value) >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("match"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), add,
                       lambda done: done["spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its id and ``spans``: start, rank, end and kind of each secret.

    Offsets count code points and ends are exclusive. A NULL text counts as
    empty. Repeated rows are each reported.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), text.alias("_text")).withColumn("_key", F.xxhash64("_id", "_text"))
    checked = rows.join(candidates(rows, rules), "_key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains("kinds", r.kind) if trigram_query(r.pattern) else F.lit(True),
                    _spans(F.col("_text"), r, i)).otherwise(none) for i, r in enumerate(rules)]
    found = checked.select("_id", *[F.coalesce(s, none).alias(f"_s{i}") for i, s in enumerate(spans)])
    return found.select(F.col("_id").alias(id_col),
                        F.sort_array(F.concat(*[f"_s{i}" for i in range(len(rules))])).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the three common kinds and every span."""
    base = ("assign", "access", "hex")
    found = find_secrets(read_corpus(spark, data_dir))
    told = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(told(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))

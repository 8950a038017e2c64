"""Finding benchmark passages in training text, even with some words changed.

Spaced seeds hash five words of every window and ignore the masked ones. Where
a document and a benchmark item share such a hash, the item is aligned with the
document around that place, word by word. A quoted part of an item counts as
well as a whole one, and words may be replaced, added or left out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus, stored, unused_name

#: 1 where the word counts, 0 where it is ignored. Together the two masks hit
#: every passage of at least 13 words of which up to a fifth has been replaced.
MASKS = ("11111", "111011")

#: The same for items of 5 to 12 words. Shorter items must be there word for word.
SHORT_MASKS = ("1111", "10111", "11011", "11101")

#: So many words may have been added or left out, on balance, between a seed and any other word of its passage.
SLACK = 2


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _masks_of(words: int, masks: tuple[str, ...]) -> tuple[str, ...]:
    """The masks that are sure to hit an item of so many words with up to a fifth of them replaced."""
    return masks if words >= 13 else SHORT_MASKS if words >= 5 else ("1" * words,)


def _seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Rows of _key, position and seed for every window of every mask."""
    hashed = texts.select("_key", F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))

    def windows(mask: str) -> Column:
        first = F.sequence(F.lit(1), F.size("_h") - len(mask) + 1)
        seeds = F.transform(first, lambda i: F.xxhash64(
            F.lit(mask), *[F.element_at("_h", (i + k).cast("int")) for k, bit in enumerate(mask) if bit == "1"]))
        return F.when(F.size("_h") >= len(mask), seeds)

    return (hashed.select("_key", F.explode(F.array(*map(windows, masks))).alias("_s"))
            .select("_key", F.posexplode("_s").alias("position", "seed")))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _same(i: Column, shift: Column) -> Column:
    return F.coalesce(F.get("_there", i + shift) == F.get("_words", i), F.lit(False))


def _places() -> Column:
    return F.sequence(F.lit(0), F.size("_words") - 1)


def _straight() -> Column:
    """Equal words where the item is laid over the document as it is: column and shift of each."""
    return F.transform(F.filter(_places(), lambda i: _same(i, F.col("_shift"))),
                       lambda i: F.struct(i.alias("column"), F.col("_shift").alias("shift")))


def _aligned() -> Column:
    """Equal words of the alignment with the fewest words replaced, added or left out.

    Words of the item are taken in order. For each shift near the seed's, the
    best alignment that ends there is kept.
    """
    def path(unequal: Column, column: Column, equal: Column) -> Column:
        return F.struct(unequal.cast("int").alias("unequal"), column.cast("int").alias("column"), equal.alias("equal"))

    def later(p: Column, n: int) -> Column:
        return path(p["unequal"] + n, p["column"] + n, p["equal"]) if n else p

    def step(paths: Column, i: Column) -> Column:
        def ending(k: int) -> Column:
            shift = F.col("_shift") + (k - SLACK)
            added = [later(paths[j], k - j) for j in range(k + 1)]  # k - j words of the document have no counterpart
            compared = _let(F.least(*added) if k else added[0], lambda p: F.when(
                _same(i, shift), path(p["unequal"], p["column"] + 1, F.concat(p["equal"], F.array(
                    F.struct(p["column"].alias("column"), shift.alias("shift")))))).otherwise(later(p, 1)))
            return F.least(compared, later(paths[k + 1], 1)) if k < 2 * SLACK else compared  # or the item's word was left out

        return F.array(*map(ending, range(2 * SLACK + 1)))

    none = path(F.lit(0), F.lit(0), F.array().cast("array<struct<column:int,shift:int>>"))
    return F.aggregate(_places(), F.array_repeat(none, 2 * SLACK + 1), step, F.array_min)["equal"]


def _passage(equal: Column, similarity: float, least_words: int) -> Column:
    """Shift where the first passage begins, NULL without one, and the number of equal words.

    Any longer passage holds one of less than twice ``least_words`` words, so no more are looked at.
    """
    fewest = F.ceil(F.least(F.lit(least_words), F.size("_words")) * similarity - 1e-9).cast("int")

    def begins(words: Column) -> Column:
        return F.filter(words, lambda word, a: F.exists(F.sequence(fewest, F.lit(2 * least_words)), lambda n: (
            (F.get(words, a + n - 1)["column"] - word["column"] + 1) * similarity <= n + 1e-9)))

    return _let(equal, lambda words: F.struct(F.get(begins(words), F.lit(0))["shift"].alias("first_word"),
                                              F.size(words).alias("same_words")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", masks: tuple[str, ...] = MASKS,
                       broadcast_seeds: int = 500_000, least_words: int = 13) -> DataFrame:
    """Documents that quote ``least_words`` words of a benchmark item, or all of a shorter one.

    At least ``similarity`` of the quoted words must be equal and in order;
    words added or left out count like replaced ones. Case and punctuation don't count. Items of fewer than
    five words must be there in full. Texts and items without words match nothing. Repeated rows of either
    table are reported once per distinct row and item.

    The benchmark's seeds are broadcast in blocks of about ``broadcast_seeds``
    rows, so a large benchmark takes more passes over the corpus, not more memory.

    Returns id, item id, first_word (where the item starts in the document,
    from 0, or would start if the quote went back to its first word),
    item_words, same_words and _key, a hash of the document's id and text.
    """
    items = stored(benchmark.select(F.col(f"`{item_col}`").alias("_item"), _words(F.col(f"`{item_text_col}`")).alias("_words"))
                   .where("_words is not null").distinct().withColumn("_key", F.xxhash64("_item", "_words")), "items")
    # Shorter seeds cost another look at every text, so only lengths that the benchmark has ask for them.
    short = [n for n, in items.select(F.size("_words")).where(F.size("_words").between(1, 12)).distinct().collect()]
    own = {_masks_of(n, masks): [m for m in short if _masks_of(m, masks) == _masks_of(n, masks)] for n in short}
    parts = [_seeds(items.where(F.size("_words") >= 13), masks)] + [
        _seeds(items.where(F.size("_words").isin(lengths)), these) for these, lengths in own.items()]
    masks = tuple(dict.fromkeys([*masks, *(m for these in own for m in these)]))
    seeds = stored(reduce(DataFrame.unionByName, parts).select("seed", F.col("_key").alias("_item_key"), F.col("position").alias("_at")), "seeds")
    rows = _keyed(docs, id_col, text_col)
    windows = _seeds(rows.select("_key", _words(F.col("_text")).alias("_words")), masks)
    blocks = 1 + seeds.count() // broadcast_seeds
    hits = None
    for block in range(blocks):
        some = F.broadcast(seeds.where(F.pmod("seed", F.lit(blocks)) == block))
        found = windows.join(some, "seed").select("_key", "_item_key", (F.col("position") - F.col("_at")).alias("_shift"))
        hits = found if hits is None else hits.union(found)
    laid = (rows.join(hits.distinct(), "_key").select("_id", "_key", "_item_key", "_shift", _words(F.col("_text")).alias("_there"))
            .join(items.select(F.col("_key").alias("_item_key"), "_item", "_words"), "_item_key"))
    near = F.filter(_places(), lambda i: reduce(or_, [_same(i, F.col("_shift") + k) for k in range(-SLACK, SLACK + 1)]))
    likely = laid.where(F.size(near) >= similarity * F.least(F.lit(least_words), F.size("_words")) - 1e-9)
    # The straight comparison finds passages that the best alignment of the whole item leaves for a better rest.
    passages = F.filter(F.array(*[_passage(equal, similarity, least_words) for equal in (_aligned(), _straight())]),
                        lambda p: p["first_word"].isNotNull())
    return (likely.select("_id", "_item", "_key", F.size("_words").alias("item_words"), F.explode(F.slice(passages, 1, 1)).alias("_p"))
            .groupBy(F.col("_id").alias(id_col), F.col("_item").alias(item_col), F.col("_p.first_word").alias("first_word"),
                     "item_words", "_key").agg(F.max("_p.same_words").alias("same_words"))
            .select(id_col, item_col, "first_word", "item_words", "same_words", "_key"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"),
                       F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("_key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that quote a benchmark item."""
    found = benchmark_overlaps(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    key = unused_name(docs, "_contaminated")
    return (docs.join(stored(found.select(F.col("_key").alias(key)).distinct(), "contaminated"),
                      F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")) == F.col(key), "left_anti"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and where it starts."""
    return benchmark_overlaps(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")).drop("_key")

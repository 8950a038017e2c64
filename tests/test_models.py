"""Ownership chains, price effects and bootstrap resamples against brute-force versions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loupe.operators.association import contingency
from loupe.operators.combine import shared_members
from loupe.operators.hierarchy import top_of_chains
from loupe.operators.regression import fit_effects
from loupe.operators.resampling import resampled_sums
from loupe.plans import realty, shop_test


def _walk(owner, node):
    path = [node]
    while path[-1] in owner:
        if owner[path[-1]] in path:
            return min(path[path.index(owner[path[-1]]):]), None
        path.append(owner[path[-1]])
    return path[-1], len(path) - 1


@pytest.mark.parametrize("kind", ["mixed", "long chain", "rings only", "empty"])
def test_chains_end_where_a_walk_ends(spark, kind):
    rng = random.Random(4)
    owner = {"mixed": {i: rng.choice([j for j in range(400) if j != i]) for i in rng.sample(range(400), 330)},
             "long chain": {i: i + 1 for i in range(300)} | {900 + i: 290 for i in range(50)},
             # A long tail of small ids leads into a ring of large ones.
             "rings only": {i: i + 1 for i in range(40)} | {40: 70, 70: 71, 71: 72, 72: 70, 80: 81, 81: 80},
             "empty": {}}[kind]
    links = spark.createDataFrame(list(owner.items()), "company long, owner long")
    found = {r.company: (r.owner, r.top, r.steps) for r in top_of_chains(links, "company", "owner").collect()}
    assert found == {c: (o, *_walk(owner, c)) for c, o in owner.items()}


def test_effects_equal_a_dense_fit(spark):
    rng = random.Random(9)
    # Made-up adverts. Town 90 has one row, and size "rare" exists only there.
    rows = [(i, rng.randrange(12), rng.choice(["s", "m", "l", None]), rng.randrange(5), rng.uniform(1, 5)) for i in range(300)]
    rows += [(300, 90, "rare", 2, 3.0)]
    data = [(*r, 2 + 0.7 * r[4] + 0.1 * r[1] - 0.2 * r[3] + rng.gauss(0, 0.3)) for r in rows]
    df = spark.createDataFrame(data, "id long, town long, size string, month int, area double, price double")
    found = {r.id: r.fitted for r in fit_effects(df, "price", ["area"], ["size", "month"], "town").collect()}
    levels = [sorted({str(r[c]) for r in rows}) for c in (1, 2, 3)]
    dense = np.array([[1, r[4], *[str(r[c]) == v for c, names in zip((1, 2, 3), levels) for v in names]] for r in rows], float)
    target = np.array([r[5] for r in data])
    expected = dense @ np.linalg.lstsq(dense, target, rcond=None)[0]
    assert len(found) == len(rows) and np.allclose([found[r[0]] for r in rows], expected, atol=1e-8)


def test_price_errors_cancel_out_in_every_group(spark, sf001):
    prices = realty.listing_fair_price(spark, sf001)
    ads = realty.listings_ingest(spark, sf001).select("listing_id", "settlement_id", "rooms", "pub_month", "total_area")
    errors = prices.join(ads, "listing_id").withColumn("e", F.log("ratio")).cache()
    assert errors.count() == prices.count() > 1000
    for group in ("settlement_id", "rooms", "pub_month"):
        assert errors.groupBy(group).agg(F.abs(F.sum("e")).alias("s")).agg(F.max("s")).first()[0] < 1e-6
    assert abs(errors.agg(F.sum(F.col("e") * F.log("total_area"))).first()[0]) < 1e-6
    errors.unpersist()


@pytest.mark.parametrize("block_units", [100, 1])
def test_resamples_have_the_exact_distribution(spark, block_units):
    values = [0.0, 1.0, 5.0, 20.0]
    units = spark.createDataFrame([(i, "A", v, 1.0) for i, v in enumerate(values)] + [(9, "B", 3.0, 1.0)],
                                  "id long, grp string, v double, one double")
    drawn = resampled_sums(units, "id", "grp", ["v", "one"], resamples=8000, block_units=block_units).toPandas()
    a, b = drawn[drawn.grp == "A"], drawn[drawn.grp == "B"]
    assert len(a) == len(b) == 8000 and set(a.one) == {4.0} and set(b.v) == {3.0}
    exact = np.array([sum(draw) for draw in itertools.product(values, repeat=4)])
    for total in np.unique(exact):
        assert (a.v <= total).mean() == pytest.approx((exact <= total).mean(), abs=0.025)


def test_interval_covers_the_observed_effect(spark, sf001):
    first, second = (shop_test.revenue_bootstrap_ci(spark, sf001).toPandas() for _ in range(2))
    assert set(first.metric) == {"revenue_per_user", "order_value"} and first.equals(second)
    assert ((first.ci_low < first.effect) & (first.effect < first.ci_high)).all()


@pytest.mark.parametrize("piece", [256, 2])
def test_shared_members_equal_set_overlaps(spark, piece):
    rng = random.Random(2)
    rows = [(rng.randrange(40), rng.randrange(9)) for _ in range(150)] + [(99, g) for g in range(9)]
    found = {(r.g, r.other): (r.common, r.similarity) for r in shared_members(
        spark.createDataFrame(rows + rows[:20], "m long, g long"), "m", "g", piece).collect()}
    sets = {g: {m for m, h in rows if h == g} for g in range(9)}
    assert found == {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
                     for a in sets for b in sets if a != b and sets[a] & sets[b]}


def test_contingency_does_not_depend_on_the_blocks(spark):
    cells = spark.createDataFrame([(i % 3, i * i % 17) for i in range(200)], "r int, c int")
    one, many = (sorted(map(tuple, contingency(cells, "r", "c", block_levels=n).collect())) for n in (1000, 2))
    assert len(one) == 3 * len({i * i % 17 for i in range(200)})
    assert [r[:3] for r in one] == [r[:3] for r in many] and np.allclose([r[3:] for r in one], [r[3:] for r in many])

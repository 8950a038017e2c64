"""Known answers for the statistical operators on small hand-made tables."""

import math

import pytest
from loupe.operators.association import (contingency, pearson_pairs, phik_from_chi2,
                                         spearman_pairs)
from loupe.operators.explore import box_stats, describe_distribution, histogram
from loupe.operators.quantiles import exact_percentiles_wide


def _units(spark):
    a = [("A", float(v)) for v in (1, 2, 3, 4, 5)]
    b = [("B", float(v)) for v in (2, 4, 6, 8, 10, 12)]
    return spark.createDataFrame(a + b, "grp string, value double")


def test_correlation(spark):
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in
                                enumerate(zip([1, 2, 2, 4, 5], [2, 1, 4, 4, 10]))],
                               "k long, x double, y double")
    assert pearson_pairs(df, [("x", "y")]).first()["value"] == pytest.approx(0.836333, abs=1e-6)
    assert spearman_pairs(df, [("x", "y")]).first()["value"] == pytest.approx(0.763158,
                                                                                    abs=1e-6)


def test_correlation_of_constant_or_single_row_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, 3.0), (3, None, 4.0)],
                               "k long, x double, y double")
    r = pearson_pairs(df, [("x", "y")]).first()
    assert r["n"] == 2 and r["value"] is None
    assert spearman_pairs(df, [("x", "y")]).first()["value"] is None


def test_distribution_summary(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    r = describe_distribution(df, "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert r["std"] == pytest.approx(43.617657, abs=1e-6)
    assert r["skewness"] == pytest.approx(2.232396, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(4.986866, abs=1e-6)
    b = box_stats(df, "v").first()
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 4.0, 1)


def test_exact_percentiles_with_ties_nulls_and_groups(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r["med"] for r in exact_percentiles_wide(df, "v", {"med": 0.5}, ["g"]).collect()}
    assert out == {"a": 1.0, "b": 5.0, None: 3.0}


def test_contingency_and_phik(spark):
    cells = [("r1", "c1")] * 40 + [("r1", "c2")] * 10 + [("r2", "c1")] * 10 + [("r2", "c2")] * 40
    out = contingency(spark.createDataFrame(cells, "r string, c string"), "r", "c").collect()
    assert out[0]["chi2"] == pytest.approx(36.0)
    assert out[0]["p_value"] == pytest.approx(1.973175e-9, rel=1e-6)
    assert phik_from_chi2(36.0, 100, 2, 2) == pytest.approx(
        math.sin(math.pi / 2 * math.sqrt(35 / 99)), abs=1e-4)


def test_phik_is_zero_below_pedestal_and_null_for_one_level():
    assert phik_from_chi2(0.5, 100, 2, 2) == 0.0
    assert phik_from_chi2(10.0, 100, 1, 3) is None


def test_histogram_counts_add_up_and_keep_empty_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 1.0), ("b", None)], "g string, v double")
    rows = histogram(df, "v", 5, ["g"]).collect()
    assert len(rows) == 10
    assert sum(r["count"] for r in rows) == 3
    assert {r["count"] for r in rows if r["g"] == "a" and r["bin"] == 5} == {1}

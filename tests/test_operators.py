"""Scalable operators checked against brute-force formulations on rows built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylens.operators.bunching import modal_bunching
from paylens.operators.common import materialize, materialize_only
from paylens.operators.histograms import empirical_cdf, fixed_bin_density
from paylens.operators.quantiles import exact_quantiles, grouped_quantiles, quantiles_bracket
from paylens.operators.quantiles import with_quantiles
from paylens.operators.ranks import ntile_profile
from paylens.operators.regression import ols_two_regressors
from paylens.session import path_exists, remove_work_folder


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        v = round(rnd.lognormvariate(0, 0.5), rnd.choice([1, 2, 6]))  # heavy ties
        rows.append((g, None if i % 97 == 0 else v))
    rows += [("single", 4.25), ("nulls", None), ("nulls", None), ("pair", 1.0), ("pair", 2.0)]
    return rows


def test_quantile_on_four_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    for method in ("bracket", "map"):
        row = exact_quantiles(df, [], "x", {"q90": 0.9, "q05": 0.05}, method).first()
        assert row.q90 == pytest.approx(7.9) and row.q05 == pytest.approx(1.15)


def test_bracket_quantiles_equal_percentile(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, x double")
    probs = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    # A low sketch accuracy makes wide brackets and exercises the rank offsets.
    got = {r.g: r for r in quantiles_bracket(df, ["g"], "x", probs, accuracy=50).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(
        *[F.percentile("x", F.lit(p)).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == {g for g, r in want.items() if r.p50 is not None}
    for g, r in got.items():
        for n in probs:
            assert r[n] == pytest.approx(want[g][n], rel=1e-12, abs=1e-12), (g, n)


@pytest.mark.parametrize("accuracy", [10, 50, 100_000])
def test_grouped_quantiles_with_aggregates_equal_percentile(spark, accuracy):
    # Groups above and below 2 * accuracy values take the bracket and the all-cells path.
    df = spark.createDataFrame(_skewed_rows(), "g string, x double")
    probs = {"p05": 0.05, "p10": 0.1, "p50": 0.5, "p95": 0.95}
    got = {r.g: r for r in grouped_quantiles(
        df, ["g"], "x", probs, [F.count(F.lit(1)).alias("n"), F.sum("x").alias("s")],
        accuracy=accuracy).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"),
        *[F.percentile("x", F.lit(p)).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == set(want)
    for g, r in got.items():
        assert r.n == want[g].n
        assert r.s == pytest.approx(want[g].s) if want[g].s is not None else r.s is None
        for n in probs:
            if want[g][n] is None:
                assert r[n] is None
            else:
                assert r[n] == pytest.approx(want[g][n], rel=1e-12, abs=1e-12), (g, n)


def test_with_quantiles_keeps_all_null_groups(spark):
    df = spark.createDataFrame(_skewed_rows(300), "g string, x double")
    base = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    out = {r.g: r for r in with_quantiles(base, df, ["g"], "x", {"p50": 0.5}).collect()}
    assert out["nulls"].p50 is None and out["nulls"].n == 2
    assert out["single"].p50 == 4.25 and out["pair"].p50 == 1.5


def _ntile_rows(spark, sizes, seed=3):
    rnd = random.Random(seed)
    rows = []
    for g, n in sizes.items():
        rows += [(g, float(rnd.randint(1, max(2, n // 4))), rnd.random()) for _ in range(n)]
    return spark.createDataFrame(rows, "g string, k double, v double")


def test_ntile_profile_matches_window_ntile(spark):
    df = _ntile_rows(spark, {"big": 2003, "p23": 23, "p7": 7, "p1": 1})
    prof = {(r.g, r.tile): r for r in ntile_profile(df, ["g"], "k", 10, {"sk": F.col("k")})
            .collect()}
    brute = (df.withColumn("t", F.ntile(10).over(Window.partitionBy("g").orderBy("k")))
             .groupBy("g", "t").agg(F.count(F.lit(1)).alias("n"), F.sum("k").alias("sk")))
    want = {(r.g, r.t): r for r in brute.collect()}
    assert set(prof) == set(want)
    for key, r in want.items():
        assert prof[key].n == r.n
        assert prof[key].sk == pytest.approx(r.sk, rel=1e-12)
    assert [prof[("p23", t)].n for t in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert sorted(t for g, t in prof if g == "p7") == list(range(1, 8))


def test_ols_recovers_exact_rates_and_flags_collinear(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(50):
        m, t = rnd.uniform(0.5, 20), rnd.uniform(1, 60)
        rows.append(("fit", 1.36 * m + 0.58 * t, m, t))
    rows += [("flat", 2.0 * k, float(k), 2.0 * k) for k in range(1, 6)]
    df = spark.createDataFrame(rows, "g string, p double, m double, t double")
    out = {r.g: r for r in ols_two_regressors(df, ["g"], F.col("p"), F.col("m"), F.col("t"),
                                                ("a", "b")).collect()}
    assert out["fit"].a == pytest.approx(1.36, rel=1e-9)
    assert out["fit"].b == pytest.approx(0.58, rel=1e-9)
    assert out["flat"].a is None and out["flat"].b is None


def test_empirical_cdf_matches_cume_dist(spark):
    rnd = random.Random(11)
    rows = [("x" if i % 4 else "y", round(rnd.uniform(0, 30), rnd.choice([0, 1, 3])))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.value): r for r in empirical_cdf(df, ["g"], "v", F.floor("v")).collect()}
    brute = (df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("c", F.sum("n").over(Window.partitionBy("g").orderBy("v"))
                         / F.sum("n").over(Window.partitionBy("g"))))
    for r in brute.collect():
        assert got[(r.g, r.v)].n == r.n
        assert got[(r.g, r.v)].cum_share == pytest.approx(r.c, rel=1e-12)
    assert len(got) == brute.count()


def test_fixed_bins_close_the_top_edge_and_handle_one_value(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (1.0,)], "x double")
    rows = {r.bin: r for r in fixed_bin_density(df, [], "x", 4).collect()}
    assert rows[4].n == 2 and rows[1].n == 1 and rows[3].n == 1
    assert sum(r.density * 0.25 for r in rows.values()) == pytest.approx(1.0)
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    only = fixed_bin_density(same, [], "x", 10).collect()
    assert len(only) == 1 and only[0].bin == 1 and only[0].n == 2 and only[0].density is None


def test_modal_bunching_ties_and_window_edges(spark):
    rows = ([("m1", 1.04)] * 3 + [("m1", 1.0499)] * 2 + [("m1", 1.02), ("m1", 1.06),
                                                         ("m1", 1.0601), ("m1", None)]
            + [("tie", 1.10)] * 2 + [("tie", 1.00)] * 2
            + [("none", 2.5), ("none", None)])
    df = spark.createDataFrame(rows, "g string, r double")
    out = {r.g: r for r in modal_bunching(df, ["g"], "r", keep_groups_without_mode=True)
           .collect()}
    assert out["m1"].mode_bin == 1.04 and out["m1"].n_trips == 9
    assert out["m1"].n_window == 7  # 1.02 and 1.06 are inside, 1.0601 is not
    assert out["m1"].bunching_pct == pytest.approx(700.0 / 9)
    assert out["tie"].mode_bin == 1.00
    assert out["none"].mode_bin is None and out["none"].bunching_pct is None
    assert out["none"].n_trips == 2


def test_only_the_result_outlives_its_intermediate_tables(spark):
    made = []

    def build():
        made.append(materialize(spark.range(5), "steps"))
        return made[0].filter("id > 2")

    result = materialize_only(spark, build, "result")
    assert sorted(r.id for r in result.collect()) == [3, 4]
    assert not any(path_exists(spark, f) for f in made[0].inputFiles())
    with pytest.raises(ValueError):
        remove_work_folder(spark, "/tmp")


def test_quantiles_of_a_group_come_from_one_aggregate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", None)], "k string, v double")
    out = exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p100": 1.0}, method="map")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2.0, 4.0), ("b", None, None)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("percentile(") == 1

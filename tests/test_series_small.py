"""Hand-worked series cases: positions, scaling, windows, splits and last-value scores."""

import math

import pytest
from pyspark.sql import functions as F

from seriesflow.functions.scaling import minmax_inverse, minmax_scale
from seriesflow.operators import metrics, scaling, series, windows

TRAIN = [10, 12, 11, 15, 14, 18, 20, 16]
TEST = [13, 17, 21, 25, 8]


def positioned(spark, values, key="a", bucket_width=2):
    rows = [(key, t, float(v)) for t, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, t long, value double")
    return series.positions(df, ["k"], "t", F.floor(F.col("t") / bucket_width))


def test_positions_and_prev_cross_buckets(spark):
    s = positioned(spark, TRAIN, bucket_width=3).orderBy("pos").collect()
    assert [r.pos for r in s] == list(range(8))
    assert [r.prev for r in s] == [None] + [float(v) for v in TRAIN[:-1]]
    assert {(r.n_values, r.lo, r.hi) for r in s} == {(8, 10.0, 20.0)}


def test_positions_interleaved_keys_and_partitions(spark):
    rows = [("a", t, float(t)) for t in range(0, 40, 2)] + [("b", t, float(-t)) for t in range(1, 40, 2)]
    df = spark.createDataFrame(rows, "k string, t long, value double").repartition(7)
    got = series.positions(df, ["k"], "t", F.floor(F.col("t") / 5)).collect()
    for k in "ab":
        mine = sorted((r.t, r.pos) for r in got if r.k == k)
        assert [p for _, p in mine] == list(range(20))


def test_scaling_worked_example(spark):
    s = positioned(spark, TRAIN).select("pos", minmax_scale("value", "lo", "hi").alias("z"), "lo", "hi")
    z = [r.z for r in s.orderBy("pos").collect()]
    assert z == pytest.approx([0, 0.2, 0.1, 0.5, 0.4, 0.8, 1.0, 0.6], abs=1e-9)
    back = s.select(minmax_inverse("z", "lo", "hi").alias("v")).collect()
    assert sorted(r.v for r in back) == pytest.approx(sorted(TRAIN), rel=1e-9)


def test_constant_series_scales_to_zero(spark):
    s = positioned(spark, [5.0] * 4).select(minmax_scale("value", "lo", "hi").alias("z"))
    assert {r.z for r in s.collect()} == {0.0}


def test_train_scaler_applied_to_test_unclipped(spark):
    train = spark.createDataFrame([("a", float(v)) for v in TRAIN], "k string, value double")
    test = spark.createDataFrame([("a", float(v)) for v in TEST] + [("b", 1.0)], "k string, value double")
    state = scaling.minmax_fit(train, ["k"])
    z = [r.z for r in scaling.apply_scaler(test, state, ["k"]).collect()]
    assert sorted(z) == pytest.approx(sorted([0.3, 0.7, 1.1, 1.5, -0.2]), abs=1e-9)


def score_rows(spark, values, time_step=3, lo=None, hi=None):
    s = positioned(spark, values)
    if lo is not None:
        s = s.withColumn("lo", F.lit(lo)).withColumn("hi", F.lit(hi))
    w = metrics.last_value_pairs(windows.with_split(s, time_step, 0.1))
    return {r.split: r for r in metrics.score(w, ["k", "split"]).collect()}


def test_last_value_scores_worked_example(spark):
    got = score_rows(spark, TRAIN)
    tr, va = got["train"], got["val"]
    assert tr.n == 4 and va.n == 1
    assert tr.r2 == pytest.approx(-0.626374, abs=1e-6)
    assert tr.mape == pytest.approx(16.507937, abs=1e-6)
    assert tr.rmse == pytest.approx(3.041381, abs=1e-6)
    assert tr.nrmse == pytest.approx(0.304138, abs=1e-6)
    assert va.mape == pytest.approx(25.0)
    assert va.rmse == pytest.approx(4.0)
    assert va.nrmse == pytest.approx(0.4)
    assert va.r2 == pytest.approx(1 - 16 / 1e-12, rel=1e-6)


def test_test_period_scores_use_train_range(spark):
    s = positioned(spark, TEST).withColumn("lo", F.lit(10.0)).withColumn("hi", F.lit(20.0))
    w = metrics.last_value_pairs(s.where(F.col("pos") >= 3))
    r = metrics.score(w, ["k"]).collect()[0]
    assert r.n == 2
    assert r.r2 == pytest.approx(-1.110727, abs=1e-6)
    assert r.mape == pytest.approx(114.25, abs=1e-6)
    assert r.rmse == pytest.approx(12.349089, abs=1e-6)
    assert r.nrmse == pytest.approx(1.234909, abs=1e-6)


def test_zero_and_negative_labels_stay_in_mape(spark):
    got = score_rows(spark, [1.0, -2.0, 0.0, 3.0, -1.0, 0.0], time_step=1)
    assert math.isfinite(got["train"].mape) and got["train"].mape > 1e10


@pytest.mark.parametrize(
    "n,n_tr,n_val",
    [(0, 0, 0), (1, 1, 0), (2, 1, 1), (5, 4, 1), (15, 13, 2), (25, 23, 2), (35, 31, 4), (45, 41, 4)],
)
def test_split_sizes_half_even(spark, n, n_tr, n_val):
    T = 3
    s = positioned(spark, [float(i) for i in range(n + T)])
    w = windows.with_split(s, T, 0.1).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in w}
    assert counts.get("train", 0) == n_tr
    assert counts.get("val", 0) == n_val


@pytest.mark.parametrize("chunk", [1, 4, 7, 1000])
def test_chunked_windows_equal_plain_windows(spark, chunk):
    vals = [float((i * 37) % 11) for i in range(40)]
    s = positioned(spark, vals, bucket_width=6).union(
        positioned(spark, [-v for v in vals[:25]], key="b", bucket_width=6)
    )
    T = 5
    got = {(r.k, r.pos): list(r.w) for r in windows.sliding_windows(s, ["k"], T, chunk=chunk).collect()}
    want = {}
    for k, vs in (("a", vals), ("b", [-v for v in vals[:25]])):
        for p in range(T, len(vs)):
            want[(k, p)] = vs[p - T : p + 1]
    assert got == want


def test_epoch_order_is_blockwise_permutation(spark):
    s = positioned(spark, [float(i) for i in range(60)])
    tr = windows.with_split(s, 3, 0.1).where(F.col("split") == "train")
    n_tr = tr.count()
    o = windows.epoch_order(tr, ["k"], [0, 1], seed=7, buffer=7).collect()
    for e in (0, 1):
        rows = sorted((r.order, r.pos) for r in o if r.epoch == e)
        assert [x for x, _ in rows] == list(range(n_tr))
        blocks = [(p - 3) // 7 for _, p in rows]
        assert blocks == sorted(blocks)
    first = [p for _, p in sorted((r.order, r.pos) for r in o if r.epoch == 0)]
    second = [p for _, p in sorted((r.order, r.pos) for r in o if r.epoch == 1)]
    assert first != second


def test_bar_series_matches_a_brute_force_over_copies_and_revisions(spark):
    import datetime as dt

    import pandas as pd

    # made-up deliveries: daily bars of two assets crossing a position-bucket
    # boundary, one bar copied 50 times, revised bars, a tie on arrival time
    # broken by rec_id, and a bar whose latest revision has no close
    day0 = dt.datetime(2023, 1, 2)
    arrive = dt.datetime(2030, 1, 1)
    rows, rid = [], 0
    for asset in (" abc.x", "DEF.Y"):
        for d in range(0, 4200, 7):
            rid += 1
            rows.append((rid, asset, "1D" if d % 2 else "1d", day0 + dt.timedelta(days=d), float(d % 13), arrive))
    rows += [rows[3]] * 50
    rows.append((10_001, "ABC.X", "1d", rows[5][3], 99.0, arrive + dt.timedelta(hours=1)))
    rows.append((10_002, "ABC.X", "1d", rows[6][3], 7.5, arrive))
    rows.append((10_003, "ABC.X", "1d", rows[7][3], None, arrive + dt.timedelta(days=1)))
    rows.append((10_004, "DEF.Y", "1d", rows[700][3], float("nan"), arrive))
    schema = "rec_id long, asset string, bin_size string, bin_ts timestamp, close double, ingested_at timestamp"
    got = series.bar_series(spark.createDataFrame(rows, schema)).toPandas()

    df = pd.DataFrame(rows, columns=["rec_id", "asset", "bin_size", "bin_ts", "close", "ingested_at"])
    df["asset"] = df["asset"].str.strip().str.upper()
    df["bin_size"] = df["bin_size"].str.lower()
    df = df.sort_values(["ingested_at", "rec_id"]).groupby(["asset", "bin_size", "bin_ts"]).tail(1)
    df = df[df["close"].notna()].sort_values(["asset", "bin_size", "bin_ts"])
    df["pos"] = df.groupby(["asset", "bin_size"]).cumcount()
    df["prev"] = df.groupby(["asset", "bin_size"])["close"].shift(1)
    want = df.rename(columns={"close": "value"})

    key = ["asset", "bin_size", "pos"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    # two bars drop: a null close and a NaN close win as latest revisions
    assert len(got) == len(want) == 2 * 600 - 2
    assert (got["bin_ts"].values == want["bin_ts"].values).all()
    assert got["value"].tolist() == want["value"].tolist()
    assert got["prev"].fillna(-1).tolist() == want["prev"].fillna(-1).tolist()
    n = want.groupby(["asset", "bin_size"])["value"].agg(["size", "min", "max"])
    for r in got.itertuples():
        assert (r.n_values, r.lo, r.hi) == tuple(n.loc[(r.asset, r.bin_size)])

"""Feature encoding, splits, the delay forest, elastic net and correlations."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.operators import modelling
from fieldlens.operators.features import frequency_index, slot_categories, split_side
from fieldlens.operators.metrics import correlation_long
from fieldlens.plans import flight_model


def test_frequency_index_ties_alphabetical(spark):
    df = spark.createDataFrame([(c,) for c in "cccaabb"], "v string")
    got = {r["value"]: r["index"] for r in frequency_index(df, "v").collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_frequency_index_orders_ranges_side_by_side(spark):
    # every value but one occurs once, so nearly all tie
    df = spark.range(5000).selectExpr("cast(if(id < 3, 7, id) as string) as v").repartition(5)
    index = frequency_index(df, "v")
    got = [r["value"] for r in index.orderBy("index").collect()]
    assert got == ["7", *sorted({str(k) for k in range(3, 5000)} - {"7"})]
    assert [r["index"] for r in index.select("index").orderBy("index").collect()] == list(range(4997))
    windows = [line for line in index._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert all("value" not in line for line in windows)      # only totals of ranges meet in one task


def test_forest_is_fitted_once_for_the_same_rows(spark, sf_tiny, scratch, monkeypatch):
    clean = jobs.flights_clean(spark, sf_tiny)
    fits = []
    fit = modelling.fit_random_forest
    monkeypatch.setattr(modelling, "fit_random_forest", lambda *a: fits.append(a) or fit(*a))

    def shared(rows, seed=1):
        return modelling.shared_random_forest(rows, flight_model.SPEC, seed, folder=scratch)

    first, again = shared(clean), shared(clean.repartition(3))
    assert len(fits) == 1
    for of in (flight_model.predictions, flight_model.forest_report, lambda f: flight_model.forest_importances(f, spark)):
        assert sorted(of(first).collect()) == sorted(of(again).collect())
    shared(clean, seed=2)
    shared(clean.where("record_id % 10 > 0"))
    assert len(fits) == 3


def test_slot_categories_zero_first(spark):
    df = spark.createDataFrame([([-1.0, 1.0],), ([0.0, 2.0],), ([5.0, 3.0],)], "features array<double>")
    got = {(r.slot, r.value): r.category for r in slot_categories(df, "features", 2).collect()}
    assert got == {}   # three values each exceed a limit of 2
    got = {(r.slot, r.value): r.category for r in slot_categories(df, "features", 3).collect()}
    assert got == {(0, 0.0): 0, (0, -1.0): 1, (0, 5.0): 2, (1, 1.0): 0, (1, 2.0): 1, (1, 3.0): 2}


def test_split_is_repeatable_and_partition_free(spark, sf_small):
    clean = jobs.flights_clean(spark, sf_small)
    a = flight_model.train_test_split(clean)
    b = flight_model.train_test_split(clean.repartition(7))
    assert a.exceptAll(b).count() == 0
    n = clean.count()
    sides = {r.side: r["count"] for r in a.groupBy("side").count().collect()}
    assert sides["train"] + sides["test"] == n
    if n >= 10000:
        assert abs(sides["train"] / n - 0.8) <= 0.01


def test_large_tables_are_fitted_in_few_partitions(spark):
    assert modelling.balanced(spark.range(45_000), "id").rdd.getNumPartitions() == 5
    assert modelling.balanced(spark.range(600_000), "id").rdd.getNumPartitions() == 24
    assert modelling.fit_partitions(48_000_000) == 48


def test_split_weights_are_normalised(spark):
    df = spark.range(20000).select(split_side("id", (4, 1), 7).alias("side"))
    share = df.where(F.col("side") == "train").count() / 20000
    assert abs(share - 0.8) < 0.01
    with pytest.raises(ValueError):
        split_side("id", (0, 0))


def test_feature_vectors_use_carrier_index(spark, sf_tiny):
    vectors = jobs.flight_feature_vectors(spark, sf_tiny)
    index = {r.carrier: r.carrier_index for r in jobs.flight_carrier_index(spark, sf_tiny).collect()}
    clean = {r.record_id: r for r in jobs.flights_clean(spark, sf_tiny).collect()}
    for v in vectors.limit(50).collect():
        c = clean[v.record_id]
        assert v.features == [c.Month, c.DayOfWeek, c.CRSDepTime, c.CRSElapsedTime, c.Distance, c.TaxiOut, index[c.UniqueCarrier]]
        assert v.ArrDelay == c.ArrDelay
    assert sorted(index.values()) == [float(i) for i in range(len(index))]


def test_forest_beats_the_mean_and_stays_in_range(spark, sf_small):
    clean = jobs.flights_clean(spark, sf_small)
    fit = flight_model.fit_delay_forest(clean)
    report = flight_model.forest_report(fit).collect()[0]
    assert report.train_rows + report.test_rows == clean.count()
    assert report.rmse < report.mean_rmse
    preds = flight_model.predictions(fit)
    train_ids = flight_model.train_test_split(clean).where("side = 'train'")
    assert preds.join(train_ids, "record_id").count() == 0
    lo, hi = clean.join(train_ids, "record_id").agg(F.min("ArrDelay"), F.max("ArrDelay")).collect()[0]
    bounds = preds.agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert lo <= bounds[0] and bounds[1] <= hi
    again = flight_model.forest_report(flight_model.fit_delay_forest(clean)).collect()[0]
    assert again.rmse == report.rmse
    imp = {r.feature: r.importance for r in flight_model.forest_importances(fit, spark).collect()}
    assert abs(sum(imp.values()) - 1.0) < 1e-9 and all(0 <= v <= 1 for v in imp.values())
    assert imp["TaxiOut"] > imp["DayOfWeek"]


def test_elastic_net_closed_form(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(1, 6)], "x double, label double")
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(data)
    assert model.coefficients[0] == pytest.approx(1.7923, abs=1e-4)
    assert model.intercept == pytest.approx(1.6232, abs=1e-4)
    assert model.summary.rootMeanSquaredError == pytest.approx(0.2938, abs=1e-4)


def test_elastic_net_terms(spark, sf_tiny):
    terms = [r.term for r in jobs.flight_elastic_net(spark, sf_tiny).collect()]
    assert terms == [*flight_model.FEATURE_NAMES, "intercept", "rmse"]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (1.0, 2.0, 4.0), (1.0, 3.0, 6.5)], "c double, x double, y double")
    got = {(r.feature_a, r.feature_b): r.corr for r in correlation_long(df, ["c", "x", "y"]).collect()}
    assert got[("c", "c")] == 1.0 and got[("c", "x")] is None and got[("x", "c")] is None
    assert got[("x", "y")] == pytest.approx(got[("y", "x")]) and -1 <= got[("x", "y")] <= 1


def test_correlation_of_hundreds_of_columns(spark):
    columns = [((F.xxhash64("id", F.lit(k)) % 100) + (F.col("id") % 7) * (k % 3)).cast("double").alias(f"c{k}") for k in range(199)]
    df = spark.range(500).select(*columns, F.lit(3).alias("same")).union(spark.range(1).select(*[F.lit(None)] * 200))
    got = {(r.feature_a, r.feature_b): r.corr for r in correlation_long(df, df.columns).collect()}
    expected = df.toPandas().dropna().astype(float).corr()
    assert len(got) == 200 * 200 and got["same", "same"] == 1.0 and got["c1", "same"] is None
    assert all(got[a, b] == pytest.approx(expected.loc[a, b], abs=1e-9) for a in expected for b in expected if "same" not in (a, b))


def test_correlation_export_refuses_existing_folder(spark, sf_tiny, scratch):
    clean = jobs.flights_clean(spark, sf_tiny)
    target = os.path.join(scratch, "corr.json")
    flight_model.export_feature_correlations(clean, target)
    assert spark.read.json(target).count() == 49
    with pytest.raises(Exception):
        flight_model.export_feature_correlations(clean, target)


def test_two_categoricals_and_id_columns(spark):
    from fieldlens.operators import modelling

    rows = [(i, float(i % 7), "abc"[i % 3], "xy"[i % 2], float(3 * (i % 7) + (i % 3))) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x double, c1 string, c2 string, y double")
    spec = modelling.ModelSpec(target="y", categoricals=["c1", "c2"], id_cols=["id"])
    assert spec.feature_names(df) == ["x", "c1", "c2"]
    fit = modelling.fit_random_forest(df, spec, seed=3)
    report = modelling.forest_report(fit).collect()[0]
    assert report.rmse < report.mean_rmse
    model = modelling.fit_elastic_net(df, spec)
    assert len(model.coefficients) == 3
    corr = modelling.correlation_matrix(df, spec).collect()
    assert len(corr) == 9


def _elastic_net_optimum(x, y, reg, l1_share):
    """Exact optimum of the standardised elastic-net objective by coordinate descent."""
    import numpy as np

    n = len(y)
    sx, sy = x.std(axis=0), y.std()
    safe = np.where(sx > 0, sx, 1.0)
    z = (x - x.mean(axis=0)) / safe
    yt = (y - y.mean()) / sy
    lam = reg / sy
    gram, corr = z.T @ z / n, z.T @ yt / n
    u = np.zeros(x.shape[1])
    for _ in range(100000):
        before = u.copy()
        for j in range(len(u)):
            if sx[j] == 0:
                continue
            rho = corr[j] - gram[j] @ u + gram[j, j] * u[j]
            u[j] = np.sign(rho) * max(abs(rho) - lam * l1_share, 0.0) / (gram[j, j] + lam * (1 - l1_share))
        if np.max(np.abs(u - before)) < 1e-13:
            break
    w = sy * u / safe
    return w, y.mean() - (w * x.mean(axis=0)).sum()


def test_elastic_net_reaches_the_optimum(spark, sf_small):
    from fieldlens.operators import modelling

    clean = jobs.flights_clean(spark, sf_small)
    spec = flight_model.SPEC
    pdf = modelling.index_categoricals(clean, spec).select(*spec.feature_columns(clean), "ArrDelay").toPandas()
    x = pdf[spec.feature_columns(clean)].to_numpy(float)
    y = pdf["ArrDelay"].to_numpy(float)
    w, b = _elastic_net_optimum(x, y, flight_model.NET_REG, flight_model.NET_L1_SHARE)
    got = {r.term: r.value for r in jobs.flight_elastic_net(spark, sf_small).collect()}
    for name, exact in zip([*flight_model.FEATURE_NAMES, "intercept"], [*w, b]):
        assert abs(got[name] - exact) <= max(0.05 * abs(exact), 0.01), (name, got[name], exact)


def test_forest_with_many_carriers(spark):
    from fieldlens.operators import modelling

    rows = [(i, float(i % 5), f"c{i % 40:02d}", float(i % 40) + (i % 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, x double, carrier string, y double")
    spec = modelling.ModelSpec(target="y", categoricals=["carrier"], id_cols=["id"])
    fit = modelling.fit_random_forest(df, spec, seed=1)
    report = modelling.forest_report(fit).collect()[0]
    assert report.rmse < report.mean_rmse


def test_saved_forest_scores_like_the_fitted_one(spark, sf_tiny, scratch):
    from fieldlens.operators import modelling

    clean = jobs.flights_clean(spark, sf_tiny)
    fit = flight_model.fit_delay_forest(clean)
    path = os.path.join(scratch, "forest")
    modelling.save_forest(fit, clean, flight_model.SPEC, path)
    expected = {r.record_id: r.prediction for r in flight_model.predictions(fit).collect()}
    test_rows = clean.join(flight_model.train_test_split(clean).where("side = 'test'"), "record_id")
    got = {r.record_id: r.prediction for r in modelling.score_saved_model(test_rows.drop("side"), path).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    # a made-up carrier the forest never saw still gets a prediction
    unseen = clean.limit(3).withColumn("UniqueCarrier", F.lit("ZZ-new"))
    assert modelling.score_saved_model(unseen, path).where("prediction IS NOT NULL").count() == 3


def test_later_file_is_scored_without_its_outcomes(spark, sf_tiny, scratch):
    from fieldlens.plans import flights
    from fieldlens.sources.tables import read_table

    clean = flights.clean_flights(read_table(spark, sf_tiny, "flight_records"), ["record_id", "source_file"])
    later = F.col("source_file") == "2008.csv"
    changed = clean.withColumn("ArrDelay", F.when(later, F.lit(-999)).otherwise(F.col("ArrDelay")))
    scores = []
    for number, rows in enumerate([clean, changed]):
        scored = flight_model.score_later_file(rows, "2008.csv", f"{scratch}/model-{number}")
        scores.append({r.record_id: r.prediction for r in scored.collect()})
    assert scores[0].keys() == scores[1].keys() and len(scores[0]) == clean.where(later).count() > 0
    assert all(abs(scores[0][k] - scores[1][k]) < 1e-9 for k in scores[0])


def test_best_candidate_is_refitted_and_saved(spark, scratch):
    from fieldlens.operators import modelling

    rows = [(i, float(i % 7), float(i % 11), 3.0 * (i % 7) - 2.0 * (i % 11)) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, a double, b double, y double")
    spec = modelling.ModelSpec(target="y", id_cols=["id"])
    candidates = {"stump": modelling.forest_regressor(1, 2, 1),
                  "line": modelling.elastic_net_regressor(0.0, 0.0, 10, "raw_features")}
    report = {r.candidate: r for r in modelling.select_model(df, spec, candidates, f"{scratch}/model").collect()}
    assert report["line"].chosen and not report["stump"].chosen and report["stump"].test_rmse is None
    assert report["line"].test_rmse < 1e-6 < report["line"].mean_rmse
    scored = modelling.score_saved_model(df, f"{scratch}/model")
    assert scored.where("abs(prediction - y) > 1e-6").count() == 0

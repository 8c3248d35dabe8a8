"""Map features, region snapshots and census classes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.operators.histogram import equal_width_histogram
from fieldlens.plans import census, geyser, panel, regions
from fieldlens.sources.geojson import read_geojson_features

DAY = dt.date(2021, 3, 1)


def _features(spark):
    """Made-up map features, two with the placeholder code."""
    rows = [
        ("f1", {"iso-a3": "AAA", "name": "Aland", "continent": "Europe"}, ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]")),
        ("f2", {"iso-a3": "BBB", "name": "Bor", "continent": "Europe"},
         ("MultiPolygon", "[[[[0,0],[1,0],[0,0]]],[[[5,5],[6,5],[6,6],[5,6],[5,5]],[[1,1],[2,2],[1,1]]]]")),
        ("f3", {"iso-a3": "-99", "name": "Nowhere"}, ("Polygon", "[[[0,0],[1,1],[0,0]]]")),
        ("f4", {"iso-a3": "-99", "name": "Elsewhere", "continent": "Asia"}, ("Polygon", "[[[0,0],[1,1],[0,0]]]")),
        ("f5", {"iso-a3": "CCC", "name": "Cee", "continent": "Asia"}, ("Polygon", "[[[0,0],[1,1],[0,0]]]")),
    ]
    return spark.createDataFrame(rows, "feature_id string, properties map<string,string>, geometry struct<type:string,coordinates:string>")


def _panel(spark):
    """Made-up prepared rows; -99 data must never match a placeholder feature."""
    measures = {m: 0.0 for m in panel.MEASURES}
    rows = []
    for iso, cont, value in (("AAA", "Europe", 10.0), ("CCC", "Asia", 0.0), ("-99", "Asia", 5.0), ("DDD", "Asia", 1000.0)):
        m = dict(measures, new_cases_smoothed_per_million=value)
        rows.append((iso, cont, iso.lower(), DAY, *[m[k] for k in panel.MEASURES]))
    schema = "iso_code string, continent string, location string, date date, " + ", ".join(f"{m} double" for m in panel.MEASURES)
    return spark.createDataFrame(rows, schema)


def test_load_features_counts_polygons_and_points(spark):
    got = {r.feature_id: (r.iso_a3, r.continent, r.polygons, r.points) for r in regions.load_features(_features(spark)).collect()}
    assert got["f1"] == ("AAA", "Europe", 1, 4)
    assert got["f2"] == ("BBB", "Europe", 2, 3 + 5 + 3)
    assert got["f3"][1] is None


def test_snapshot_keeps_regions_without_data(spark):
    snap = {r.feature_id: r for r in regions.region_snapshot(_panel(spark), _features(spark), DAY,
                                                              "new_cases_smoothed_per_million").collect()}
    assert sorted(snap) == ["f1", "f2", "f3", "f4", "f5"]
    assert snap["f1"].value == 10.0 and snap["f2"].value is None and snap["f3"].value is None
    assert snap["f5"].value == 0.0 and snap["f5"].position is None   # zero is off the log scale
    assert snap["f1"].position == 0.5 and snap["f1"].stop == 4       # only positive value


def test_snapshot_for_one_continent(spark):
    snap = regions.region_snapshot(_panel(spark), _features(spark), DAY, "new_cases_smoothed_per_million", "Asia").collect()
    assert sorted(r.feature_id for r in snap) == ["f4", "f5"]


def test_all_days_grid(spark):
    feats = _features(spark)
    data = _panel(spark).unionByName(_panel(spark).withColumn("date", F.lit(dt.date(2021, 3, 5))))
    grid = regions.region_snapshot_all_days(data, feats, "new_cases_smoothed_per_million")
    assert grid.count() == 5 * 2   # every feature on every panel date, no filler days


def test_unmatched_codes(spark):
    got = {r.code: (r.side, r.features, r.data_rows) for r in regions.unmatched_codes(_panel(spark), _features(spark)).collect()}
    assert got == {"BBB": ("map_only", 1, 0), "DDD": ("data_only", 0, 1), "-99": ("data_only", 0, 1)}


def test_geojson_source(spark, scratch):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "x1", "properties": {"iso-a3": "AAA", "name": "Aland", "labelrank": 3},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]}},
        {"type": "Feature", "properties": {"iso-a3": "-99", "name": "Nowhere"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [0, 0]]]]}},
    ]}
    with open(f"{scratch}/world.js", "w") as f:
        f.write("window.map = " + json.dumps(doc) + ";\n")
    features = read_geojson_features(spark, f"{scratch}/world.js")
    loaded = {r.iso_a3: r for r in regions.load_features(features).collect()}
    assert loaded["AAA"].feature_id == "x1" and loaded["AAA"].points == 3
    assert loaded["-99"].geometry_type == "MultiPolygon" and loaded["-99"].polygons == 1


@pytest.mark.parametrize("block_bytes", [97, 1 << 27])
def test_geojson_file_is_split_over_tasks(spark, scratch, block_bytes):
    # made-up names with the characters that structure JSON
    names = ["plain", "a } b", "{ open", 'quote " and }', "back\\", "}}{{", "é } ü", ""]
    features = [
        {"type": "Feature", "properties": {"name": names[k % 8], "inner": {"k": [{"k": k}]}},
         "geometry": None if k % 5 == 0 else {"type": "Polygon", "coordinates": [[[k, 0], [1, k], [k, 0]]]}}
        for k in range(60)
    ]
    doc = {"type": "FeatureCollection", "name": "all { of } them", "features": features, "note": "{}"}
    for name, indent in (("dense.json", None), ("wide.json", 2)):
        with open(f"{scratch}/{name}", "w") as f:
            json.dump(doc, f, indent=indent, ensure_ascii=False)
    with open(f"{scratch}/none.json", "w") as f:
        json.dump({"type": "FeatureCollection", "features": []}, f)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    try:
        loaded = {r.feature_id: r for r in read_geojson_features(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    # the name of the collection holds a closing brace but ends no object
    assert set(loaded) == {f"{name}#{k}" for name in ("dense.json", "wide.json") for k in range(60)}
    for key, row in loaded.items():
        feature = features[int(key.split("#")[1])]
        assert row.properties["name"] == feature["properties"]["name"]
        assert json.loads(row.properties["inner"]) == feature["properties"]["inner"]
        geometry = feature["geometry"]
        assert (row.geometry and json.loads(row.geometry.coordinates)) == (geometry and geometry["coordinates"])


def test_choropleth_classes(spark):
    rows = [(1, "a,x", 5.0), (2, "a,y", 50.0), (3, "b,z", 95.0), (4, "b,w", None)]
    counties = spark.createDataFrame(
        [(p, n, 0, v, 1.0, 1.0, 1.0) for p, n, v in rows],
        "position bigint, name string, total_pop bigint, white double, black double, hispanic double, asian double")
    labels = [f"shade{i}" for i in range(1, 101)]
    got = {r.position: r for r in census.choropleth_classes(counties, "white", 20.0, 80.0, labels).collect()}
    assert [got[p].clamped for p in (1, 2, 3, 4)] == [20.0, 50.0, 80.0, None]
    assert [got[p]["class"] for p in (1, 2, 3, 4)] == [1, 50, 100, None]
    assert got[3].shade == "shade100" and got[4].shade is None
    long = census.classes_long(counties).where(F.col("measure") == "black").collect()
    assert {r["class"] for r in long} == {50}   # a constant share sits in the middle class


def test_histograms_sum_to_values(spark, sf_small):
    waits = spark.read.parquet(f"{sf_small}/geyser_waits.parquet")
    hist = geyser.waiting_histogram(waits, 7).collect()
    assert sum(h["count"] for h in hist) == waits.where(F.col("waiting_min").isNotNull()).count()
    assert hist[0].lower == waits.agg(F.min("waiting_min")).collect()[0][0]
    shares = jobs.county_share_histogram(spark, sf_small).collect()
    counties = spark.read.parquet(f"{sf_small}/county_shares.parquet")
    assert sum(h["count"] for h in shares) == counties.where(F.col("white").isNotNull()).count()


def test_waiting_quartiles_rank_error(spark, sf_small):
    pdf = spark.read.parquet(f"{sf_small}/geyser_waits.parquet").toPandas()
    for r in jobs.waiting_quantiles_approx(spark, sf_small).collect():
        values = sorted(pdf[r.measure].dropna())
        n = len(values)
        assert r.rows == n and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_shade_labels_ramp_from_white():
    labels = census.shade_labels("white")
    assert len(labels) == 100 and labels[0] == "#FFFFFF" and labels[-1] == "#006400"
    assert census.shade_labels("black")[50] == "#7E7E7E"


def test_whole_numbers_are_scanned_once(spark, sf_small):
    waits = spark.read.parquet(f"{sf_small}/geyser_waits.parquet").selectExpr("cast(waiting_min as int) as x", "waiting_min as y")
    once, twice = equal_width_histogram(waits, "x", 7), equal_width_histogram(waits, "y", 7)
    assert sorted(once.collect()) == sorted(twice.collect())
    final = once._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan")[0]
    assert "ReusedExchange" in final      # the bounds come from the counted values


def test_histogram_of_no_values(spark):
    from fieldlens.operators.histogram import equal_width_histogram

    empty = spark.createDataFrame([(None,), (None,)], "x double")
    hist = equal_width_histogram(empty, "x", 3).collect()
    assert [(h.bin, h.lower, h["count"]) for h in hist] == [(1, None, 0), (2, None, 0), (3, None, 0)]


def test_choropleth_with_fixed_class_range(spark):
    counties = spark.createDataFrame(
        [(1, "a,x", 0, 30.0, 1.0, 1.0, 1.0), (2, "a,y", 0, 40.0, 1.0, 1.0, 1.0)],
        "position bigint, name string, total_pop bigint, white double, black double, hispanic double, asian double")
    observed = {r.position: r["class"] for r in census.choropleth_classes(counties).collect()}
    fixed = {r.position: r["class"] for r in census.choropleth_classes(counties, class_range=(0.0, 100.0)).collect()}
    assert observed == {1: 1, 2: 100}
    assert fixed == {1: 30, 2: 40}


def test_coloured_shapes_keep_shapes_without_a_county(spark):
    # made-up counties and shapes; names differ on purpose
    counties = spark.createDataFrame(
        [(1, "a", 0.0), (2, "b", 100.0), (3, "c", None), (4, "no shape", 50.0)], "position bigint, name string, black double")
    shapes = spark.createDataFrame([(p, f"shape {p}", None) for p in (1, 2, 3, 9)],
                                   "position bigint, name string, outline array<struct<lon: double, lat: double>>")
    got = {r.position: (r.name, r["class"], r.shade) for r in census.coloured_shapes(shapes, counties, "black").collect()}
    assert got == {1: ("shape 1", 1, "#FFFFFF"), 2: ("shape 2", 100, "#000000"),
                   3: ("shape 3", None, None), 9: ("shape 9", None, None)}

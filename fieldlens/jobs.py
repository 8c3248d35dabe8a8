"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
domain tables (``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or the command line calls; the
DataFrame-level logic they compose lives in ``fieldlens.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.dates import instant_as_wall_clock, wall_clock_micros
from fieldlens.plans import census, flight_model, flights, geyser, pagecounts, panel, regions
from fieldlens.session import shared_work_dir
from fieldlens.sources.tables import read_table


# ---------------------------------------------------------------- flights

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_records")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return flights.clean_flights(_records(spark, folder))


def flight_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """All yearly files' records, header rows removed, text unchanged."""
    return flights.load_flight_records(_records(spark, folder))


def flights_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column modelling table."""
    return _clean(spark, folder)


def flight_clean_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped by reason, per source file."""
    return flights.clean_audit(_records(spark, folder))


def flight_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records cleaning drops, with the first reason."""
    return flights.rejected_records(_records(spark, folder))


def flight_hour_rounding(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled departure rounded to the hour, for every non-header record."""
    return flights.hour_rounding(_records(spark, folder))


def flight_preview(spark: SparkSession, folder: str, rows: int = 3) -> DataFrame:
    """First cleaned rows by record_id."""
    return flights.preview(_clean(spark, folder), rows)


def flight_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flights delivered more than once under different record numbers."""
    return flights.duplicate_groups(_records(spark, folder))


def flight_carrier_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay per carrier."""
    return flights.carrier_delay_summary(_clean(spark, folder))


def flight_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay per rounded departure hour."""
    return flights.delay_by_hour(_clean(spark, folder))


def flight_arrdelay_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of arrival delay."""
    return flights.arrival_delay_histogram(_clean(spark, folder), bins)


def flight_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay percentiles per carrier."""
    return flights.delay_quantiles(_clean(spark, folder))


def flight_carrier_index(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers numbered by frequency."""
    return flight_model.carrier_index(_clean(spark, folder))


def flight_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-feature arrays next to the arrival-delay target."""
    return flight_model.feature_vectors(_clean(spark, folder))


def flight_slot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical feature slots and their category numbers."""
    return flight_model.categorical_slots(_clean(spark, folder))


def flight_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 split of the cleaned flights."""
    return flight_model.train_test_split(_clean(spark, folder))


def flight_delay_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the default delay forest."""
    return flight_model.forest_report(flight_model.fit_delay_forest(_clean(spark, folder)))


def flight_delay_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Forest predictions for the held-out flights."""
    return flight_model.predictions(flight_model.fit_delay_forest(_clean(spark, folder)))


def flight_forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Feature importances of the delay forest."""
    return flight_model.forest_importances(flight_model.fit_delay_forest(_clean(spark, folder)), spark)


def flight_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net coefficients, intercept and training RMSE."""
    return flight_model.elastic_net(_clean(spark, folder), spark)


def flight_feature_correlation_export(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of model features."""
    return flight_model.feature_correlations(_clean(spark, folder))


def flight_delay_scoring(spark: SparkSession, folder: str, scored_file: str | None = None) -> DataFrame:
    """Delays of one file's flights, by default the last file's, predicted by a saved forest of earlier files."""
    records = _records(spark, folder)
    scored_file = scored_file or records.agg(F.max("source_file")).first()[0]
    clean = flights.clean_flights(records, ["record_id", "source_file"])
    return flight_model.score_later_file(clean, scored_file, shared_work_dir(spark, "delay-forest"))


def flight_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated errors of the delay models; the best is refitted and saved."""
    return flight_model.select_delay_model(_clean(spark, folder), shared_work_dir(spark, "delay-model"))


def flight_aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Every aircraft's flights of a day in order, with the arrival before each departure."""
    return flights.aircraft_rotations(_records(spark, folder))


def flight_delay_history(spark: SparkSession, folder: str, window: int = 28) -> DataFrame:
    """Recent delays at each flight's departure airport and on its route, as known before its day."""
    return flights.delay_history(_records(spark, folder), window)


# ------------------------------------------------------------- page counts

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pagecount_lines")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return pagecounts.parse_lines(_lines(spark, folder))


def pagecount_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed log rows."""
    return _parsed(spark, folder)


def pagecount_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed log rows with their reason."""
    return pagecounts.bad_lines(_lines(spark, folder))


def pagecount_report(spark: SparkSession, folder: str, prefix: str = pagecounts.DEFAULT_PREFIX) -> DataFrame:
    """Lines, projects and bytes for projects with a prefix."""
    return pagecounts.report(_lines(spark, folder), prefix)


def pagecount_report_per_file(spark: SparkSession, folder: str, prefix: str = pagecounts.DEFAULT_PREFIX) -> DataFrame:
    """The report per hourly file."""
    return pagecounts.report_per_file(_lines(spark, folder), prefix)


def pagecount_top_pages(
    spark: SparkSession, folder: str, prefix: str = pagecounts.DEFAULT_PREFIX, k: int = 5
) -> DataFrame:
    """Largest rows by bytes among projects with a prefix."""
    return pagecounts.top_pages(_parsed(spark, folder), prefix, k, "content_size")


def pagecount_top_visited_pages(
    spark: SparkSession, folder: str, prefix: str = pagecounts.DEFAULT_PREFIX, k: int = 5
) -> DataFrame:
    """Most requested rows among projects with a prefix (ranked by requests, then bytes)."""
    return pagecounts.top_pages(_parsed(spark, folder), prefix, k, "num_requests")


def pagecount_top_pages_per_file(
    spark: SparkSession, folder: str, prefix: str = pagecounts.DEFAULT_PREFIX, k: int = 5
) -> DataFrame:
    """Largest rows by bytes of projects with a prefix, in every file."""
    return pagecounts.top_pages_per_file(_parsed(spark, folder), prefix, k)


def pagecount_distinct_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct project codes."""
    return pagecounts.distinct_projects(_parsed(spark, folder))


def pagecount_project_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per project."""
    return pagecounts.project_totals(_parsed(spark, folder))


def pagecount_hourly_project_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per log hour and project."""
    return pagecounts.hourly_project_totals(_parsed(spark, folder))


def pagecount_top_pages_per_project(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Most requested pages per project."""
    return pagecounts.top_pages_per_project(_parsed(spark, folder), k)


def pagecount_prefix_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per language root."""
    return pagecounts.prefix_rollup(_parsed(spark, folder))


def pagecount_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file, line) with first arrival and copies."""
    return pagecounts.dedup_lines(_lines(spark, folder))


def pagecount_approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per project."""
    return pagecounts.approx_distinct_pages(_parsed(spark, folder))


def pagecount_requests_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate request percentiles per project."""
    return pagecounts.requests_quantiles(_parsed(spark, folder))


def pagecount_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival times and delay per hourly file."""
    return pagecounts.file_arrivals(_lines(spark, folder))


def pagecount_daily_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The daily page table: requests, bytes and hourly profile per page, written by day."""
    path = shared_work_dir(spark, "daily-pages")
    pagecounts.write_daily_pages(_lines(spark, folder), path)
    return pagecounts.read_daily_pages(spark, path)


def pagecount_canonical_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes of each page over all spellings of its title."""
    return pagecounts.canonical_pages(_lines(spark, folder))


def pagecount_rising_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Pages whose requests grew most since the day before, per day and project."""
    return pagecounts.rising_pages(pagecount_daily_pages(spark, folder), k)


# ------------------------------------------------------------------ panel

def _country_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_days")


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.prepare(_country_days(spark, folder))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "map_features")


def panel_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared country-by-day panel."""
    return _panel(spark, folder)


def panel_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and median day of the panel."""
    return panel.date_bounds(_panel(spark, folder))


def panel_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct locations."""
    return panel.locations(_panel(spark, folder))


def _median_day(prepared: DataFrame):
    """The dashboards' default day: one date, computed once like a start-up value."""
    return panel.date_bounds(prepared).first()["median_day"]


def region_snapshot(
    spark: SparkSession,
    folder: str,
    day: str | None = None,
    measure: str = panel.DEFAULT_MEASURE,
    continent: str = panel.WHOLE_WORLD,
) -> DataFrame:
    """Snapshot of a measure on one day, by default the panel's median day."""
    rows = _country_days(spark, folder)
    day = day or _median_day(panel.prepare(rows))
    prepared = panel.prepare(panel.rows_of_day(rows, day))
    return regions.region_snapshot(prepared, _features(spark, folder), day, measure, continent)


def compare_entities(
    spark: SparkSession,
    folder: str,
    measure: str = panel.DEFAULT_MEASURE,
    first: str | None = None,
    second: str | None = None,
) -> DataFrame:
    """One measure over time for two locations, by default those with the most rows."""
    prepared = _panel(spark, folder)
    if first or second:
        return panel.compare_entities(prepared, measure, first or second, second or first)
    rows = panel.rows_of_locations(prepared, panel.busiest_locations(prepared, 2), 2)
    return rows.select("iso_code", "location", "date", F.col(panel.check_measure(measure)).alias("value"))


def compare_measures(
    spark: SparkSession,
    folder: str,
    x: str = "new_cases_smoothed_per_million",
    y: str = "new_deaths_smoothed_per_million",
    location: str | None = None,
) -> DataFrame:
    """Two measures against each other for one location, by default that with the most rows."""
    prepared = _panel(spark, folder)
    if location:
        return panel.compare_measures(prepared, location, x, y)
    rows = panel.rows_of_locations(prepared, panel.busiest_locations(prepared, 1), 1)
    x, y = panel.check_measure(x), panel.check_measure(y)
    return rows.select("iso_code", "location", "date", F.col(x).alias("x"), F.col(y).alias("y"))


def panel_dashboard_data(
    spark: SparkSession,
    folder: str,
    measures: list[str] | None = None,
    locations: list[str] | None = None,
    continent: str = panel.WHOLE_WORLD,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Every country, day and measure with its label, narrowed by the choices given."""
    return panel.dashboard_rows(_panel(spark, folder), measures, locations, continent, first_day, last_day)


def panel_release_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after merging every release."""
    return panel.upsert_all_releases(_country_days(spark, folder))


def panel_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Country-days published in several releases."""
    return panel.revision_report(_country_days(spark, folder))


def panel_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting period and missing days per country."""
    return panel.coverage_gaps(_panel(spark, folder))


def panel_as_of_release(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as known halfway between the first and last publication."""
    rows = _country_days(spark, folder)
    micros = wall_clock_micros("release_ts")
    middle = ((F.min(micros) + F.max(micros)) / 2).cast("bigint")
    mid = rows.select(instant_as_wall_clock(F.timestamp_micros(middle))).scalar()
    return panel.as_of_release(rows, mid)


def panel_late_publications(spark: SparkSession, folder: str, min_days: int = 7) -> DataFrame:
    """Rows published ``min_days`` or more days after their date."""
    return panel.late_publications(_country_days(spark, folder), min_days)


def panel_continent_day_summary(spark: SparkSession, folder: str, measure: str = panel.DEFAULT_MEASURE) -> DataFrame:
    """One measure summarised per continent and day."""
    return panel.continent_day_summary(_panel(spark, folder), measure)


def panel_latest_value_per_location(
    spark: SparkSession, folder: str, measure: str = panel.DEFAULT_MEASURE
) -> DataFrame:
    """Latest reported value of a measure per country."""
    return panel.latest_value_per_location(_country_days(spark, folder), measure)


def panel_complete_series(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken daily series of every country, written as a table."""
    path = shared_work_dir(spark, "complete-series")
    series = panel.complete_series(_country_days(spark, folder))
    series.write.parquet(path)
    return spark.read.schema(series.schema).parquet(path)


def panel_similar_countries(
    spark: SparkSession, folder: str, measure: str = panel.DEFAULT_MEASURE, k: int = 5, min_days: int = 30
) -> DataFrame:
    """Countries whose course of a measure is most like each country's."""
    return panel.similar_countries(_country_days(spark, folder), measure, k, min_days)


def panel_growth_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which infections grew, per country."""
    return panel.growth_phases(_country_days(spark, folder))


def panel_series_packed(spark: SparkSession, folder: str, measure: str = panel.DEFAULT_MEASURE) -> DataFrame:
    """One measure's series packed per country."""
    return panel.series_packed(_panel(spark, folder), measure)


def panel_median_by_continent_approx(
    spark: SparkSession, folder: str, measure: str = panel.DEFAULT_MEASURE
) -> DataFrame:
    """Approximate median of a measure per continent and day."""
    return panel.median_by_continent(_panel(spark, folder), measure)


def region_snapshot_all_days(spark: SparkSession, folder: str, measure: str = panel.DEFAULT_MEASURE) -> DataFrame:
    """Whole-world snapshots of a measure for every panel day."""
    return regions.region_snapshot_all_days(_panel(spark, folder), _features(spark, folder), measure)


def panel_unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes present on one side only of the panel-to-map join."""
    return regions.unmatched_codes(_panel(spark, folder), _features(spark, folder))


def map_features_load(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed regions with code, name, continent and geometry size."""
    return regions.load_features(_features(spark, folder))


# ----------------------------------------------------------------- census

def _counties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "county_shares")


def choropleth_classes(
    spark: SparkSession, folder: str, measure: str = "white", lo: float = 0.0, hi: float = 100.0
) -> DataFrame:
    """Shade classes of one census share, clamped to a range."""
    return census.choropleth_classes(_counties(spark, folder), measure, lo, hi)


def county_classes_long(spark: SparkSession, folder: str, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Shade classes of all four shares."""
    return census.classes_long(_counties(spark, folder), lo, hi)


def county_share_histogram(spark: SparkSession, folder: str, measure: str = "white", bins: int = 30) -> DataFrame:
    """Equal-width histogram of one census share."""
    return census.share_histogram(_counties(spark, folder), measure, bins)


def county_shapes_join(
    spark: SparkSession, folder: str, measure: str = "white", lo: float = 0.0, hi: float = 100.0
) -> DataFrame:
    """Every map shape with its county's share, class and colour."""
    shapes = read_table(spark, folder, "county_shapes")
    return census.coloured_shapes(shapes, _counties(spark, folder), measure, lo, hi)


# ----------------------------------------------------------------- geyser

def _waits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geyser_waits")


def waiting_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of waiting times."""
    return geyser.waiting_histogram(_waits(spark, folder), bins)


def waiting_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of eruption length and waiting time."""
    return geyser.quartiles(_waits(spark, folder))

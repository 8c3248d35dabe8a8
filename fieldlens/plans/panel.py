"""Country-by-day indicator panel: preparation, releases, series and summaries.

The export is published in releases: the same country-day may appear
again later with revised values, exactly repeated, or weeks late.
Preparation keeps, per (iso_code, date), the row of the latest release
(ties: the largest measures, compared in order, null lowest), parses the
ISO date strictly, keeps eleven columns and fills missing measures with 0.
Dashboards then filter and reshape the prepared panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions.dates import instant_as_wall_clock, parse_iso_date
from fieldlens.operators.cleaning import fill_missing_zero
from fieldlens.operators.latest import latest_by_key
from fieldlens.operators.quantiles import approx_quantiles
from fieldlens.operators.ranking import top_k_per_group
from fieldlens.sources.tables import read_or_empty

# The seven measures a dashboard can show, in table order.
MEASURES = [
    "total_cases_per_million", "total_deaths_per_million", "new_cases_smoothed_per_million",
    "new_deaths_smoothed_per_million", "reproduction_rate", "people_fully_vaccinated_per_hundred",
    "total_boosters_per_hundred",
]
# Measures that count from the start; over a gap they keep their last value.
CUMULATIVE = ["total_cases_per_million", "total_deaths_per_million", "people_fully_vaccinated_per_hundred", "total_boosters_per_hundred"]
# All 17 measures of the export, in table order.
ALL_MEASURES = [
    "total_cases", "new_cases", "new_cases_smoothed", "total_deaths", "new_deaths",
    "new_deaths_smoothed", "total_cases_per_million", "new_cases_per_million",
    "new_cases_smoothed_per_million", "total_deaths_per_million", "new_deaths_per_million",
    "new_deaths_smoothed_per_million", "reproduction_rate", "people_fully_vaccinated_per_hundred",
    "total_boosters_per_hundred", "stringency_index", "population",
]
RAW_COLUMNS = ["iso_code", "continent", "location", "date", *ALL_MEASURES, "release_ts"]
RAW_TYPES = {**dict.fromkeys(["iso_code", "continent", "location", "date"], "string"), "release_ts": "timestamp_ntz"}
# Most files that a month of the merged table is written to.
MONTH_FILES = 4
# Blocks of countries that are compared two by two, and how many series one row of a comparison holds.
SERIES_BLOCKS, SERIES_PER_ROW = 16, 8
PANEL_COLUMNS = ["iso_code", "continent", "location", "date", *MEASURES]
CONTINENTS = ["Africa", "Asia", "Europe", "North America", "South America", "Oceania"]
WHOLE_WORLD = "The Whole World"
DEFAULT_MEASURE = "new_cases_smoothed_per_million"


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The indicator export from header CSV files, columns matched by name.

    Files in one folder must share their column order; others raise.

    Measures are cast to double (``NA`` and other text become null), the
    date stays text for strict parsing later, and ``release_ts`` is taken
    from the files when present, else from each file's modification time.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    present = set(raw.columns)
    cols = []
    for c in ["iso_code", "continent", "location", "date"]:
        cols.append((F.col(c) if c in present else F.lit(None).cast("string")).alias(c))
    for m in ALL_MEASURES:
        cols.append((F.col(m).try_cast("double") if m in present else F.lit(None).cast("double")).alias(m))
    if "release_ts" in present:
        release = F.col("release_ts").try_cast("timestamp_ntz")
    else:
        release = instant_as_wall_clock("_metadata.file_modification_time")
    cols.append(release.alias("release_ts"))
    return raw.select(*cols)


def write_prepared(rows: DataFrame, path: str, rejected_path: str | None = None, mode: str = "errorifexists") -> None:
    """Write the prepared panel, and optionally the rows set aside for unreadable dates."""
    prepare(rows).write.mode(mode).parquet(path)
    if rejected_path:
        rejected_dates(rows).write.mode(mode).parquet(rejected_path)


def check_measure(measure: str) -> str:
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; choose one of {MEASURES}")
    return measure


def latest_release(rows: DataFrame) -> DataFrame:
    """Per (iso_code, date): valid dates only, the latest release, eleven columns, nulls kept."""
    dated = rows.withColumn("date", parse_iso_date("date")).where(F.col("date").isNotNull())
    best = latest_by_key(dated, ["iso_code", "date"], ["release_ts", *MEASURES], ["continent", "location"])
    return best.select(*PANEL_COLUMNS)


def prepare(rows: DataFrame) -> DataFrame:
    """The prepared panel: latest release per country-day, missing measures as 0.0."""
    return fill_missing_zero(latest_release(rows), MEASURES)


def as_of_release(rows: DataFrame, as_of) -> DataFrame:
    """The prepared panel as known at publication time ``as_of``."""
    known = rows.where(F.col("release_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return prepare(known)


def rejected_dates(rows: DataFrame) -> DataFrame:
    """Export rows whose date is empty, malformed or impossible."""
    return rows.where(parse_iso_date("date").isNull())


def date_bounds(panel: DataFrame) -> DataFrame:
    """First, last and median day over rows (mean of the two middle days, rounded down).

    Rows are first counted per day (a partial aggregate), so only the
    distinct days, never the rows, are ordered to find the middle.
    """
    per_day = panel.groupBy(F.unix_date("date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    stats = per_day.agg(
        F.min("d").alias("first"),
        F.max("d").alias("last"),
        F.sum("n").alias("rows"),
        # weighted median: each day carries its row count
        F.percentile(F.col("d"), F.lit(0.5), F.col("n")).alias("median"),
    )
    return stats.select(
        F.date_from_unix_date(F.col("first").cast("int")).alias("first_day"),
        F.date_from_unix_date(F.col("last").cast("int")).alias("last_day"),
        F.date_from_unix_date(F.floor("median").cast("int")).alias("median_day"),
    )


def locations(panel: DataFrame) -> DataFrame:
    """Distinct location texts, aggregates included."""
    return panel.select("location").distinct()


def compare_entities(panel: DataFrame, measure: str, first: str, second: str) -> DataFrame:
    """One measure over time for two locations (naming one twice gives its rows once)."""
    check_measure(measure)
    return panel.where(F.col("location").isin(first, second)).select(
        "iso_code", "location", "date", F.col(measure).alias("value")
    )


def compare_measures(panel: DataFrame, location: str, x: str, y: str) -> DataFrame:
    """Two measures of one location paired day by day."""
    check_measure(x)
    check_measure(y)
    return panel.where(F.col("location") == location).select(
        "iso_code", "location", "date", F.col(x).alias("x"), F.col(y).alias("y")
    )


def merge_releases(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a release batch into the table keyed by (iso_code, raw date text).

    A row wins when its release_ts is later; on equal release_ts the larger
    measures in table order win, null lowest.  The merge is a maximum, so
    re-applying a batch, or applying batches in any grouping, gives the
    same table.
    """
    both = current.select(*RAW_COLUMNS).unionByName(batch.select(*RAW_COLUMNS))
    best = latest_by_key(both, ["iso_code", "date"], ["release_ts", *ALL_MEASURES], ["continent", "location"])
    return best.select(*RAW_COLUMNS)


def read_release_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows that :func:`merge_release_into` keeps, with their ``month`` and ``version``.

    Of each month only the newest version is read.
    """
    schema = ", ".join(f"{c} {RAW_TYPES.get(c, 'double')}" for c in RAW_COLUMNS) + ", month string, version int"
    rows = read_or_empty(spark, table, schema)
    # one row per month; their names and numbers come from the folders
    newest = rows.groupBy("month").agg(F.max("version").alias("version")).collect()
    label = F.concat_ws("/", "month", "version")
    return rows.where(label.isin([f"{row['month']}/{row['version']}" for row in newest]))


def merge_release_into(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge a release into the lasting ``table`` keyed by country and day, a Parquet folder.

    Only the months that the release has days of are read and written again, each
    as a new version beside the old one; all other files stay as they are, and
    nothing is overwritten, so readers are never disturbed. Applying a release
    twice changes no row.
    """
    day = parse_iso_date("date")
    month = F.when(day.isNotNull(), F.substring("date", 1, 7)).otherwise(F.lit("unreadable"))
    months = [row["month"] for row in batch.select(month.alias("month")).distinct().collect()]
    if not months:
        return
    current = read_release_table(spark, table)
    version = current.agg(F.max("version")).first()[0]
    merged = merge_releases(current.where(F.col("month").isin(months)), batch)
    versioned = merged.withColumns({"month": month, "version": F.lit(0 if version is None else version + 1)})
    # countries of a month share a few files
    spread = versioned.repartition("month", F.pmod(F.hash("iso_code"), F.lit(MONTH_FILES)))
    spread.write.mode("append").partitionBy("month", "version").parquet(table)


def upsert_all_releases(rows: DataFrame) -> DataFrame:
    """The keyed table after merging every release.

    Because the merge is a maximum, folding the batches one release day at
    a time equals one aggregate over all of them, which is what runs here.
    """
    best = latest_by_key(rows, ["iso_code", "date"], ["release_ts", *ALL_MEASURES], ["continent", "location"])
    return best.select(*RAW_COLUMNS)


def revision_report(rows: DataFrame) -> DataFrame:
    """Country-days published in at least two releases, and whether values changed.

    Rows are reduced per release first, then per country-day; value changes
    are detected by comparing the smallest and largest measure tuple, so no
    distinct aggregate or row list is needed.
    """
    values = F.struct(*[F.col(c) for c in ALL_MEASURES])
    per_release = rows.groupBy("iso_code", "date", "release_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.min(values).alias("lo"), F.max(values).alias("hi")
    )
    per_key = per_release.groupBy("iso_code", "date").agg(
        F.count(F.lit(1)).alias("releases"),
        F.sum("rows").alias("rows"),
        F.min("release_ts").alias("first_release"),
        F.max("release_ts").alias("last_release"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_key.where(F.col("releases") >= 2).select(
        "iso_code", "date", "releases", "rows", "first_release", "last_release",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("changed"),
    )


def coverage_gaps(panel: DataFrame) -> DataFrame:
    """Per country: reporting period, days present and days missing inside it."""
    per_country = panel.groupBy("iso_code").agg(
        F.max_by("location", "date").alias("location"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        # the prepared panel has one row per (iso_code, date)
        F.count(F.lit(1)).alias("days_present"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_country.withColumn("days_missing", (span - F.col("days_present")).cast("bigint"))


def late_publications(rows: DataFrame, min_days: int = 7) -> DataFrame:
    """Rows published at least ``min_days`` whole days after the start of their date."""
    dated = rows.withColumn("day", parse_iso_date("date")).where(F.col("day").isNotNull())
    late = F.datediff(F.to_date("release_ts"), F.col("day"))
    return dated.select(
        "iso_code", "location", F.col("day").alias("date"), "release_ts", late.cast("int").alias("days_late")
    ).where(F.col("days_late") >= min_days)


def continent_day_summary(panel: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Per continent and day: reporting countries and min, max and mean of a measure."""
    check_measure(measure)
    v = F.col(measure)
    return panel.where(F.col("continent").isNotNull()).groupBy("continent", "date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def latest_value_per_location(rows: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Per country: location on its latest date, and the latest reported value and its date."""
    check_measure(measure)
    reduced = latest_release(rows)
    reported = F.when(F.col(measure).isNotNull(), F.col("date"))
    return reduced.groupBy("iso_code").agg(
        F.max_by("location", "date").alias("location"),
        F.max(reported).alias("last_date"),
        F.max_by(F.col(measure), reported).alias("value"),
    )


def series_packed(panel: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Per country, its date-ordered (date, value) points in one row.

    A country has at most one point per calendar day, so a row's size is
    bounded by the panel's span in days, not by the data volume.
    """
    check_measure(measure)
    point = F.struct(F.col("date").alias("date"), F.col(measure).alias("value"))
    return panel.groupBy("iso_code").agg(
        F.max_by("location", "date").alias("location"),
        F.array_sort(F.collect_list(point)).alias("points"),
    )


def median_by_continent(panel: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Approximate median of a measure per continent and day."""
    check_measure(measure)
    rows = panel.where(F.col("continent").isNotNull())
    return approx_quantiles(rows, ["continent", "date"], measure, {"median": 0.5}, count_col="locations")


def measure_label(measure: str) -> str:
    """The measure's name as menus and chart legends show it."""
    return check_measure(measure).replace("_", " ").title()


def dashboard_rows(
    panel: DataFrame,
    measures: list[str] | None = None,
    locations: list[str] | None = None,
    continent: str = WHOLE_WORLD,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """One row per country, day and measure, with the measure's label.

    Every choice left out keeps all rows; those given apply together. The
    whole world includes rows without a continent.
    """
    chosen = MEASURES if measures is None else list(dict.fromkeys(map(check_measure, measures)))
    rows = panel if chosen else panel.limit(0)
    if locations is not None:
        rows = rows.where(F.col("location").isin(locations))
    if continent != WHOLE_WORLD:
        rows = rows.where(F.col("continent") == continent)
    if first_day is not None:
        rows = rows.where(F.col("date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        rows = rows.where(F.col("date") <= F.lit(last_day).cast("date"))
    values = [
        F.struct(F.lit(m).alias("measure"), F.lit(measure_label(m)).alias("label"), F.col(m).alias("value"))
        for m in chosen or MEASURES
    ]
    return rows.select("iso_code", "continent", "location", "date", F.inline(F.array(*values)))


def rows_of_day(rows: DataFrame, day) -> DataFrame:
    """Export rows of one day, chosen by the raw ISO text so that the scan skips all others."""
    return rows.where(F.col("date") == str(day))


def busiest_locations(panel: DataFrame, count: int = 2) -> DataFrame:
    """The ``count`` locations with the most prepared rows (ties by name): dashboard defaults."""
    per_location = panel.groupBy("location").agg(F.count(F.lit(1)).alias("_rows"))
    return per_location.orderBy(F.desc("_rows"), F.asc("location")).limit(count).select("location")


def rows_of_locations(panel: DataFrame, chosen: DataFrame, count: int) -> DataFrame:
    """Panel rows whose location is among ``chosen``, at most ``count`` names, so they are broadcast."""
    return panel.join(F.broadcast(chosen.limit(count)), "location", "left_semi")


def complete_series(rows: DataFrame) -> DataFrame:
    """Each country's days from its first to its last without gaps, marked by ``has_row``.

    Cumulative measures keep the value last reported; other missing measures are
    0.0. Each row also stands for the days up to the next one, so the calendar is
    never joined. Continent and location are those of the last day.
    """
    country = Window.partitionBy("iso_code").orderBy("date")
    so_far, whole = country.rowsBetween(Window.unboundedPreceding, 0), country.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.date_sub(F.lead("date").over(country), 1), F.col("date"))
    known = latest_release(rows).select(
        "iso_code", F.last("continent").over(whole).alias("continent"), F.last("location").over(whole).alias("location"), "date",
        *[F.last(m, ignorenulls=True).over(so_far).alias(m) if m in CUMULATIVE else F.col(m) for m in MEASURES],
        following.alias("until"),
    ).select("*", F.explode(F.sequence("date", "until")).alias("day"))
    has_row = F.col("day") == F.col("date")
    return known.select(
        "iso_code", "continent", "location", F.col("day").alias("date"),
        *[F.coalesce(F.col(m) if m in CUMULATIVE else F.when(has_row, F.col(m)), F.lit(0.0)).alias(m) for m in MEASURES],
        has_row.alias("has_row"),
    )


def _aligned_series(rows: DataFrame, measure: str) -> DataFrame:
    """One row per country: its values ``xs``, one for each day of the table, null where none was reported.

    Aggregates such as the whole world are left out, and so are countries whose measure never changes.
    """
    dates = rows.select(parse_iso_date("date").alias("date")).where(F.col("date").isNotNull())
    days = dates.agg(F.array_sort(F.collect_set("date")).alias("dates")).select(F.posexplode("dates").alias("day", "date"))
    reported = F.when(F.col(measure).isNotNull(), F.struct("day", F.col(measure).alias("x")))
    countries = latest_release(rows).join(F.broadcast(days), "date").groupBy("iso_code").agg(
        F.count("continent").alias("named"), F.min(measure).alias("low"), F.max(measure).alias("high"),
        F.array_sort(F.collect_list(reported)).alias("known"),
    )

    def after_gap(value, i):
        before = F.coalesce(F.get("known", i - 1)["day"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(None).cast("double"), value["day"] - before - 1), F.array(value["x"]))

    return countries.where("named > 0 and low < high").select("iso_code", F.flatten(F.transform("known", after_gap)).alias("xs"))


def similar_countries(rows: DataFrame, measure: str = DEFAULT_MEASURE, k: int = 5, min_days: int = 30) -> DataFrame:
    """The ``k`` countries whose course of a measure correlates best with each country's.

    Two countries are compared over the days on which both reported, at least
    ``min_days``; aggregates such as the whole world take no part. Countries are dealt
    to blocks, and every two blocks meet in one task with their whole series, so the
    sums of a pair are never shuffled. Each row compares a day of one country with several others.
    """
    check_measure(measure)
    series = _aligned_series(rows, measure).withColumn("block", F.pmod(F.hash("iso_code"), F.lit(SERIES_BLOCKS)))
    left = series.select("iso_code", "xs", F.col("block").alias("i"), F.explode(F.sequence("block", F.lit(SERIES_BLOCKS - 1))).alias("j"))
    slots = range(SERIES_PER_ROW)
    place = F.row_number().over(Window.partitionBy("block").orderBy("iso_code")) - 1
    others = series.withColumn("place", place).groupBy("block", F.floor(F.col("place") / SERIES_PER_ROW).alias("row")).agg(
        F.array_sort(F.collect_list("iso_code")).alias("names"),
        *[F.first(F.when(F.col("place") % SERIES_PER_ROW == s, F.col("xs")), ignorenulls=True).alias(f"ys{s}") for s in slots],
    )
    right = others.select("names", *[f"ys{s}" for s in slots], F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    days = left.join(right.hint("merge"), ["i", "j"]).select(
        "i", "j", "iso_code", "names", *[f"ys{s}" for s in slots], F.posexplode("xs").alias("day", "x")
    ).where(F.col("x").isNotNull()).select("i", "j", "iso_code", "names", "x", *[F.get(f"ys{s}", "day").alias(f"y{s}") for s in slots])
    sums = {"shared_days": F.regr_count, "xx": F.regr_sxx, "yy": F.regr_syy, "xy": F.regr_sxy}
    compared = days.groupBy("i", "j", "iso_code", "names").agg(*[f(f"y{s}", "x").alias(f"{name}{s}") for s in slots for name, f in sums.items()])
    partners = F.array(*[F.struct(F.get("names", F.lit(s)).alias("similar_iso_code"), *[F.col(f"{name}{s}").alias(name) for name in sums]) for s in slots])
    pairs = compared.select("i", "j", "iso_code", F.inline(partners)).where((F.col("i") < F.col("j")) | (F.col("iso_code") < F.col("similar_iso_code")))
    similarity = F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))
    # a measure that is constant over the shared days has a sum of squares of exactly 0
    known = pairs.where((F.col("shared_days") >= min_days) & (F.col("xx") > 0) & (F.col("yy") > 0)).select(
        "iso_code", "similar_iso_code", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), similarity)).alias("similarity"), "shared_days"
    ).where(F.col("similarity").isNotNull())
    # each pair counts for both of its countries
    ends = F.array(*[F.struct(F.col(a).alias("iso_code"), F.col(b).alias("similar_iso_code"))
                     for a, b in (("iso_code", "similar_iso_code"), ("similar_iso_code", "iso_code"))])
    both = known.select(F.inline(ends), "similarity", "shared_days")
    ranked = top_k_per_group(both, ["iso_code"], [F.desc(F.round("similarity", 9)), F.asc("similar_iso_code")], k)
    return ranked.select("iso_code", "rank", "similar_iso_code", "similarity", "shared_days")


def growth_phases(rows: DataFrame) -> DataFrame:
    """Periods in which infections grew: successive reported days with a reproduction rate above 1.

    Days without a rate neither end nor lengthen a phase.
    """
    country = Window.partitionBy("iso_code")
    until = country.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("reproduction_rate")
    days = latest_release(rows).select(
        "iso_code", F.last("location").over(country.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("location"),
        "date", rate, F.count_if(rate <= 1).over(until).alias("phase"),
    )
    phases = days.where(rate > 1).groupBy("iso_code", "phase").agg(
        F.first("location").alias("location"), F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("reported_days"), F.max(rate).alias("highest_rate"),
    )
    return phases.drop("phase")

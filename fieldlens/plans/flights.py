"""Flight records: loading, cleaning, audit and arrival-delay summaries.

Raw rows are the 29 text fields of yearly flight CSV files plus a load
number (``record_id``) and the file name (``source_file``).  Cleaning turns
them into the eight-column modelling table used by the delay models:

1. rows repeating the header are dropped;
2. six columns are cast with the lenient integer rule;
3. the scheduled departure clock time becomes its nearest hour;
4. cancelled flights (or an unreadable cancel flag) are dropped;
5. outcome and excluded columns are dropped;
6. rows with any null left are dropped.

Every step is a column expression, so the whole chain runs as one
generated-code stage straight off the scan, which reads only the columns
the result needs.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions.casts import lenient_int
from fieldlens.functions.clock import hhmm_to_hour
from fieldlens.functions.dates import parse_iso_date
from fieldlens.operators.cleaning import drop_header_rows, is_header_row, select_complete_rows
from fieldlens.operators.histogram import equal_width_histogram
from fieldlens.operators.quantiles import approx_quantiles
from fieldlens.sources.csv import number_csv_rows, read_csv_files, read_csv_with_header
from fieldlens.sources.tables import read_or_empty

# The 29 fields of a yearly flight CSV file, in file order.
FLIGHT_FIELDS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Columns cast with the lenient integer rule.
INTEGER_COLUMNS = ["Month", "DayOfWeek", "CRSElapsedTime", "ArrDelay", "Distance", "TaxiOut"]

# The modelling table, in file order.
CLEAN_COLUMNS = [
    "Month", "DayOfWeek", "CRSDepTime", "UniqueCarrier", "CRSElapsedTime", "ArrDelay",
    "Distance", "TaxiOut",
]

# Record numbers of files that bring none: 2^36 places for each of 2^27 files.
ROWS_PER_FILE = 1 << 36
MOST_FILES = 1 << 27
# CSV options that keep every field's text as it stands in the file: white space stays, and a
# marker for missing fields that no file holds keeps them apart from quoted empty ones.
AS_WRITTEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\x00", "emptyValue": ""}

TARGET = "ArrDelay"
# Reasons a record is dropped, in the order they are tested.
HEADER, CANCELLED, INCOMPLETE, CLEAN = "header", "cancelled", "incomplete", "clean"


def is_cancelled() -> Column:
    """The cancel test: a flag that is unreadable or at least 1 drops the row."""
    flag = lenient_int("Cancelled")
    return flag.isNull() | (flag >= 1)


def clean_flights(records: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Raw flight records to the eight-column modelling table.

    Header rows need no test of their own here: their cancel flag is the
    text ``Cancelled``, which is not a number, so the cancel test drops them
    and the scan can stay pruned to the ten columns the result and the
    cancel test use.
    """
    id_cols = ["record_id"] if id_cols is None else id_cols
    # Casts are projected once; the hour is derived from the projected
    # integer in a second step, which Catalyst keeps separate rather than
    # repeating the cast inside the hour arithmetic.
    casts = {c: lenient_int(c) for c in INTEGER_COLUMNS}
    casts["_dep_clock"] = lenient_int("CRSDepTime")
    kept = records.filter(~is_cancelled()).select(
        *[F.col(c) for c in id_cols], F.col("UniqueCarrier"), *[v.alias(k) for k, v in casts.items()]
    )
    outputs = {c: F.col(c) for c in id_cols}
    for c in CLEAN_COLUMNS:
        outputs[c] = hhmm_to_hour("_dep_clock") if c == "CRSDepTime" else F.col(c)
    # identifiers ride along without taking part in the completeness test
    return select_complete_rows(kept, outputs, CLEAN_COLUMNS, carried=id_cols)


def write_clean_flights(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the modelling table as Parquet."""
    clean.write.mode(mode).parquet(path)


def write_rejected_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the quarantine of rejected records (record_id, source_file, reason)."""
    rejected_records(records).write.mode(mode).parquet(path)


def load_flight_records(records: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Rows of the named yearly files (all by default) without repeated header rows."""
    if files is not None and not files:
        raise ValueError("at least one file name is required")
    chosen = records if files is None else records.filter(F.col("source_file").isin(files))
    return drop_header_rows(chosen, FLIGHT_FIELDS).select("record_id", "source_file", *FLIGHT_FIELDS)


def read_flight_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read yearly flight CSV files into the raw record layout.

    Each file is read with its header as column names and files are
    aligned by name.  ``record_id`` is taken from the files when the first of
    them carries one; otherwise records are numbered by their place in their
    file (see :func:`numbered_flight_files`).  Quoted empty fields are empty text,
    unquoted ones null.
    """
    if not names:
        raise ValueError("at least one file name is required")
    if "record_id" not in read_csv_with_header(spark, os.path.join(folder, names[0])).columns:
        return numbered_flight_files(spark, folder, names, {})
    raw = read_csv_files(spark, folder, names, **AS_WRITTEN)
    # A repeated header row carries the text "record_id" in that column.
    table = raw.withColumn("record_id", F.col("record_id").try_cast("bigint"))
    return drop_header_rows(table, FLIGHT_FIELDS).select("record_id", "source_file", *FLIGHT_FIELDS)


def file_numbers(names: list[str], taken: dict[str, int]) -> dict[str, int]:
    """A number for each file name: a hash of the name, or the next one that no other file has.

    ``taken`` holds the numbers that files already have; they keep them.
    """
    numbers = dict(taken)
    for name in sorted(set(names) - set(taken)):
        number = zlib.crc32(name.encode()) % MOST_FILES
        while number in numbers.values():
            number = (number + 1) % MOST_FILES
        numbers[name] = number
    return numbers


def numbered_flight_files(spark: SparkSession, folder: str, names: list[str], taken: dict[str, int]) -> DataFrame:
    """Records of flight CSV files that bring no numbers, with one made of file and place.

    ``record_id`` is the file's number (see :func:`file_numbers`) times
    ``ROWS_PER_FILE`` plus the record's place in the file.  So copies of a record
    have different numbers, and these depend neither on the other files nor on how
    the work is divided.
    """
    numbers = F.create_map(*[F.lit(x) for item in file_numbers(names, taken).items() for x in item])
    rows = number_csv_rows(spark, folder, sorted(set(names)), **AS_WRITTEN)
    record_id = numbers[F.col("source_file")].cast("long") * ROWS_PER_FILE + F.col("file_row")
    return drop_header_rows(rows, FLIGHT_FIELDS).select(record_id.alias("record_id"), "source_file", *FLIGHT_FIELDS)


def import_flight_files(spark: SparkSession, folder: str, names: list[str], table: str) -> None:
    """Add yearly flight CSV files without record numbers to the lasting ``table``, a Parquet folder.

    Every record gets a number of its own.  Files that the table already holds are
    skipped, so an import can be repeated after a failure and adding a further file
    changes no earlier record.  The table has one folder per source file.
    """
    held = read_flight_archive(spark, table).groupBy("source_file").agg(F.min("record_id").alias("first")).collect()
    taken = {row["source_file"]: row["first"] // ROWS_PER_FILE for row in held}
    new = sorted(set(names) - set(taken))
    if new:
        records = numbered_flight_files(spark, folder, new, taken)
        records.write.mode("append").partitionBy("source_file").parquet(table)


def read_flight_archive(spark: SparkSession, table: str) -> DataFrame:
    """The records of :func:`import_flight_files`; a filter on ``source_file`` reads only its folder."""
    schema = "record_id bigint, source_file string, " + ", ".join(f"{c} string" for c in FLIGHT_FIELDS)
    return read_or_empty(spark, table, schema).select("record_id", "source_file", *FLIGHT_FIELDS)


def rejection_reason() -> Column:
    """First reason a raw record is dropped by cleaning, or ``clean``.

    The departure hour is null exactly when its clock value is, so the
    completeness test needs only the casts, not the hour arithmetic.
    """
    incomplete = F.col("UniqueCarrier").isNull() | lenient_int("CRSDepTime").isNull()
    for c in INTEGER_COLUMNS:
        incomplete = incomplete | lenient_int(c).isNull()
    return (
        F.when(is_header_row(FLIGHT_FIELDS), F.lit(HEADER))
        .when(is_cancelled(), F.lit(CANCELLED))
        .when(incomplete, F.lit(INCOMPLETE))
        .otherwise(F.lit(CLEAN))
    )


def clean_audit(records: DataFrame) -> DataFrame:
    """Per source file: all rows and the rows dropped by each reason, and those kept."""
    reason = F.col("reason")
    counted = records.select("source_file", rejection_reason().alias("reason"))

    def n(r: str) -> Column:
        return F.count(F.when(reason == r, F.lit(1)))

    return counted.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        n(HEADER).alias("header_rows"),
        n(CANCELLED).alias("cancelled_rows"),
        n(INCOMPLETE).alias("incomplete_rows"),
        n(CLEAN).alias("clean_rows"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Every record cleaning drops, with the first reason that drops it."""
    reasons = records.select("record_id", "source_file", rejection_reason().alias("reason"))
    dropped = F.when(F.col("reason") != CLEAN, F.col("reason"))
    return select_complete_rows(
        reasons, {"record_id": F.col("record_id"), "source_file": F.col("source_file"), "reason": dropped}, ["reason"]
    )


def hour_rounding(records: DataFrame) -> DataFrame:
    """Scheduled departure text and its rounded hour for every non-header record."""
    return drop_header_rows(records, FLIGHT_FIELDS).select(
        "record_id",
        F.col("CRSDepTime").alias("crs_dep_text"),
        hhmm_to_hour(lenient_int("CRSDepTime")).alias("dep_hour"),
    )


def preview(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` cleaned rows with the smallest record_id (a top-k, not a full sort)."""
    return clean.orderBy("record_id").limit(n)


def _duplicate_candidates(records: DataFrame) -> DataFrame:
    """Non-header records whose 64-bit field hash occurs more than once.

    Copies are rare, so the 29 text fields are not shuffled for every
    record: a hash of the fields (with a null marker per field) finds
    candidates while only (hash, count) pairs cross the network.  Exact
    grouping on the fields afterwards keeps hash collisions from merging
    different flights.
    """
    fields = drop_header_rows(records, FLIGHT_FIELDS)
    markers = [F.isnull(F.col(c)) for c in FLIGHT_FIELDS]
    hashed = fields.withColumn("_h", F.xxhash64(*[F.col(c) for c in FLIGHT_FIELDS], *markers))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return hashed.join(repeated, "_h", "left_semi")


def duplicate_groups(records: DataFrame) -> DataFrame:
    """Groups of records identical in all 29 fields (null equal to null), ids packed per group.

    Both steps aggregate map-side, so a very large group of copies is
    combined inside each task; its id list is still one row, so for
    unbounded groups use ``duplicate_members``.
    """
    groups = _duplicate_candidates(records).groupBy(*FLIGHT_FIELDS).agg(
        F.min("record_id").alias("first_record_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("record_id")).alias("record_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("first_record_id", "copies", "record_ids")


def duplicate_members(records: DataFrame) -> DataFrame:
    """(first_record_id, copies, record_id) for every record that has a copy.

    The long form of ``duplicate_groups``: group sizes and first ids are
    algebraic aggregates, and members are joined back on the fields, so no
    row grows with a group (adaptive execution splits a hot group's join).
    """
    candidates = _duplicate_candidates(records)
    groups = candidates.groupBy(*FLIGHT_FIELDS).agg(
        F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    members = candidates.join(groups, [candidates[c].eqNullSafe(groups[c]) for c in FLIGHT_FIELDS], "inner")
    return members.select("first_record_id", "copies", candidates["record_id"])


def carrier_delay_summary(clean: DataFrame) -> DataFrame:
    """Flights and mean, smallest and largest arrival delay per carrier."""
    return clean.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(TARGET).alias("mean_arr_delay"),
        F.min(TARGET).alias("min_arr_delay"),
        F.max(TARGET).alias("max_arr_delay"),
    )


def delay_by_hour(clean: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per rounded scheduled departure hour."""
    return clean.groupBy(F.col("CRSDepTime").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(TARGET).alias("mean_arr_delay")
    )


def arrival_delay_histogram(clean: DataFrame, n: int = 30) -> DataFrame:
    """Equal-width histogram of arrival delay between its minimum and maximum."""
    return equal_width_histogram(clean, TARGET, n)


def delay_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier."""
    by_carrier = clean.select(F.col("UniqueCarrier").alias("carrier"), TARGET)
    return approx_quantiles(
        by_carrier, ["carrier"], TARGET, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_col="flights"
    )



def flight_date() -> Column:
    """The day of a raw record; null unless its year, month and day form one."""
    parts = [F.format_string("%04d", lenient_int("Year")), *[F.format_string("%02d", lenient_int(c)) for c in ("Month", "DayofMonth")]]
    known = lenient_int("Year").isNotNull() & lenient_int("Month").isNotNull() & lenient_int("DayofMonth").isNotNull()
    return F.when(known, parse_iso_date(F.concat_ws("-", *parts)))


def aircraft_rotations(records: DataFrame) -> DataFrame:
    """Each aircraft's flights of a day in order, with the arrival before each departure.

    Cancelled flights and those without a known aircraft, day or scheduled
    departure are left out, and copies of a record count once. Copies are reduced
    inside each task before records meet, so many of them do no harm; an aircraft's
    day is the largest group that has to be ordered.
    """
    aircraft = F.col("TailNum").isNotNull() & ~F.col("TailNum").isin("", "NA", "UNKNOW")
    usable = drop_header_rows(records, FLIGHT_FIELDS).where(aircraft & (lenient_int("Cancelled") < 1) & lenient_int("CRSDepTime").isNotNull())
    flown = usable.groupBy(*FLIGHT_FIELDS).agg(F.min("record_id").alias("record_id")).select(
        "record_id", "TailNum", flight_date().alias("flight_date"), lenient_int("CRSDepTime").alias("clock"),
        lenient_int("DepDelay").alias("dep_delay"), lenient_int("ArrDelay").alias("arr_delay"), "Origin", "Dest",
    )
    day = Window.partitionBy("TailNum", "flight_date").orderBy("clock", "record_id")
    return flown.where(F.col("flight_date").isNotNull()).select(
        "record_id", "TailNum", "flight_date", F.row_number().over(day).alias("leg"), "dep_delay",
        F.lag("record_id").over(day).alias("previous_record_id"), F.lag("arr_delay").over(day).alias("previous_arr_delay"),
        (F.lag("Dest").over(day) == F.col("Origin")).alias("connected"),
    )


def delay_history(records: DataFrame, window: int = 28) -> DataFrame:
    """Number and mean arrival delay of the flights from the same airport, and on the same route, in the days before.

    The history of a cleaned flight covers the ``window`` days before its own, so
    nothing of its day or later is used. Delays are summed per day first: only one
    row per airport (or route) and day is ordered, and flights look theirs up.
    """
    if window < 1:
        raise ValueError("window must be at least 1 day")
    dated = records.withColumn("flight_date", flight_date())
    clean = clean_flights(dated, ["record_id", "Origin", "Dest", "flight_date"]).select("record_id", "Origin", "Dest", "flight_date", TARGET)
    result = clean.drop(TARGET)
    for name, keys in (("origin", ["Origin"]), ("route", ["Origin", "Dest"])):
        daily = clean.dropna(subset=[*keys, "flight_date"]).groupBy(*keys, "flight_date").agg(
            F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("total")
        )
        before = Window.partitionBy(*keys).orderBy(F.unix_date("flight_date")).rangeBetween(-window, -1)
        flights, total = F.coalesce(F.sum("n").over(before), F.lit(0)), F.sum("total").over(before)
        history = daily.select(*keys, "flight_date", flights.alias(f"{name}_flights"), F.try_divide(total, flights).alias(f"{name}_mean_delay"))
        result = result.join(history, [*keys, "flight_date"], "left")
    return result.select(
        "record_id", "flight_date", F.coalesce("origin_flights", F.lit(0)).alias("origin_flights"), "origin_mean_delay",
        F.coalesce("route_flights", F.lit(0)).alias("route_flights"), "route_mean_delay",
    )

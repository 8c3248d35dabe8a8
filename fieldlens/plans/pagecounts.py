"""Hourly page-view logs: parsing, quarantine, reports, rankings and rollups.

A log line is ``project title requests bytes``.  Parsing splits on single
spaces and keeps well-formed lines (at least four fields, fields 3 and 4
64-bit integers); malformed ones go to a quarantine with a reason, or fail
the job in strict mode.  All reports are aggregates over the parsed rows;
repeated and re-delivered lines count each time unless de-duplicated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions.casts import strict_long
from fieldlens.functions.dates import instant_as_wall_clock, wall_clock_micros
from fieldlens.functions.logline import field, problem_of, split_fields
from fieldlens.operators.cleaning import select_complete_rows
from fieldlens.operators.quantiles import approx_quantiles
from fieldlens.operators.ranking import top_k, top_k_per_group

DEFAULT_PREFIX = "en"
PARSED_COLUMNS = ["dump_file", "dump_hour", "project_name", "page_title", "num_requests", "content_size"]
# log2 of the HyperLogLog register count: about 0.4% relative standard error,
# and exact counting (a coupon list) below a few thousand distinct titles.
HLL_LG_K = 16
DAILY_SCHEMA = "day date, project_name string, page_title string, requests bigint, bytes bigint, hourly array<bigint>"


def _typed_fields(lines: DataFrame) -> DataFrame:
    """Input rows with the line split once and its four fields typed.

    The split is projected on its own, so the field lookups that follow
    read the array instead of splitting the line again for each field.
    """
    split = lines.select("*", split_fields("line").alias("_fields"))
    f = F.col("_fields")
    return split.select(
        *lines.columns,
        field(f, 1).alias("project_name"),
        field(f, 2).alias("page_title"),
        strict_long(field(f, 3)).alias("num_requests"),
        strict_long(field(f, 4)).alias("content_size"),
        F.size(f).alias("_field_count"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its parsed fields and ``problem`` (null when well formed)."""
    typed = _typed_fields(lines)
    problem = problem_of(F.col("_field_count"), F.col("num_requests"), F.col("content_size"))
    return typed.select(*lines.columns, "project_name", "page_title", "num_requests", "content_size",
                        problem.alias("problem"))


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed log rows as (dump_file, dump_hour, project, title, requests, bytes).

    A line is well formed exactly when both numbers parse (a short line has
    no third or fourth field).  In strict mode the first malformed line
    fails the job with its text.
    """
    typed = _typed_fields(lines)
    if strict:
        # A filter condition is always evaluated, so the error cannot be pruned away.
        problem = problem_of(F.col("_field_count"), F.col("num_requests"), F.col("content_size"))
        error = F.raise_error(F.concat(F.lit("malformed log line ("), problem, F.lit("): "), F.col("line")))
        typed = typed.where(F.when(problem.isNotNull(), error).isNull())
    outputs = {c: F.col(c) for c in PARSED_COLUMNS}
    return select_complete_rows(typed, outputs, ["num_requests", "content_size"], carried=["dump_file", "dump_hour"])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Malformed input rows, verbatim, with the reason each was rejected."""
    return (
        classify_lines(lines)
        .where(F.col("problem").isNotNull())
        .select("dump_file", "arrived_at", "line", F.col("problem").alias("reason"))
    )


def write_parsed_log(
    lines: DataFrame, parsed_path: str, quarantine_path: str, mode: str = "errorifexists", by_day: bool = True
) -> None:
    """Write the parsed table and the quarantine of malformed lines.

    With ``by_day`` the parsed table is partitioned by the log day
    (``log_day``, from dump_hour), so readers of a day or hour range prune
    whole folders.  Each task writes its own file per day it holds; no
    shuffle gathers a whole day into one task.
    """
    parsed = parse_lines(lines)
    if by_day:
        day = F.to_date("dump_hour")
        parsed.withColumn("log_day", day).write.mode(mode).partitionBy("log_day").parquet(parsed_path)
    else:
        parsed.write.mode(mode).parquet(parsed_path)
    bad_lines(lines).write.mode(mode).parquet(quarantine_path)


def _prefix_bytes(prefix: str) -> Column:
    """Sum of bytes of parsed rows whose project starts with ``prefix`` (null when none)."""
    ok = F.col("problem").isNull() & F.col("project_name").startswith(prefix)
    return F.sum(F.when(ok, F.col("content_size")))


def _parsed_projects() -> Column:
    return F.count_distinct(F.when(F.col("problem").isNull(), F.col("project_name")))


def report(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All input lines, distinct parsed projects and prefix bytes, in one pass."""
    return classify_lines(lines).agg(
        F.count(F.lit(1)).alias("lines"),
        _parsed_projects().alias("projects"),
        _prefix_bytes(prefix).alias("prefix_bytes"),
    )


def report_per_file(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The report of ``report`` for every hourly file.

    The distinct project count is done in two steps: (file, project) pairs
    are reduced first, so no file's lines are ever gathered in one task.
    """
    classified = classify_lines(lines)
    ok = F.col("problem").isNull()
    per_project = classified.groupBy(
        "dump_file", F.when(ok, F.col("project_name")).alias("project_name"), F.when(ok, F.lit(True)).alias("parsed")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ok & F.col("project_name").startswith(prefix), F.col("content_size"))).alias("prefix_bytes"),
    )
    return per_project.groupBy("dump_file").agg(
        F.sum("lines").alias("lines"),
        F.count(F.when(F.col("parsed"), F.lit(1))).alias("projects"),
        F.sum("prefix_bytes").alias("prefix_bytes"),
    )


def top_pages(parsed: DataFrame, prefix: str = DEFAULT_PREFIX, k: int = 5, by: str = "content_size") -> DataFrame:
    """The k rows with the largest ``by`` among projects starting with ``prefix``."""
    if by not in ("content_size", "num_requests"):
        raise ValueError("by must be content_size or num_requests")
    other = "num_requests" if by == "content_size" else "content_size"
    rows = parsed.where(F.col("project_name").startswith(prefix))
    order = [F.desc(by), F.desc(other), F.asc("project_name"), F.asc("page_title")]
    ranked = top_k(rows, order, k)
    return ranked.select("rank", "project_name", "page_title", "num_requests", "content_size")


def top_pages_per_file(parsed: DataFrame, prefix: str = DEFAULT_PREFIX, k: int = 5) -> DataFrame:
    """The k rows with the largest bytes for prefix projects within every file."""
    rows = parsed.where(F.col("project_name").startswith(prefix))
    order = [F.desc("content_size"), F.asc("project_name"), F.asc("page_title"), F.desc("num_requests")]
    ranked = top_k_per_group(rows, ["dump_file"], order, k)
    return ranked.select("dump_file", "rank", "project_name", "page_title", "num_requests", "content_size")


def distinct_projects(parsed: DataFrame) -> DataFrame:
    """Distinct project codes, compared exactly."""
    return parsed.select("project_name").distinct()


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("num_requests").alias("requests"),
        F.sum("content_size").alias("bytes"),
    ]


def project_totals(parsed: DataFrame) -> DataFrame:
    """Lines, requests and bytes per project."""
    return parsed.groupBy("project_name").agg(*_totals())


def hourly_project_totals(parsed: DataFrame) -> DataFrame:
    """Lines, requests and bytes per log hour (never arrival time) and project."""
    return parsed.groupBy("dump_hour", "project_name").agg(*_totals())


def top_pages_per_project(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested pages of every project over the whole log."""
    pages = parsed.groupBy("project_name", "page_title").agg(
        F.sum("num_requests").alias("requests"), F.sum("content_size").alias("bytes")
    )
    ranked = top_k_per_group(pages, ["project_name"], [F.desc("requests"), F.asc("page_title")], k)
    return ranked.select("project_name", "rank", "page_title", "requests", "bytes")


def prefix_rollup(parsed: DataFrame) -> DataFrame:
    """Totals rolled up from projects to their language root (text before the first dot).

    Projects are reduced first, so the second aggregate sees one row per project.
    """
    per_project = project_totals(parsed)
    root = F.substring_index(F.col("project_name"), ".", 1)
    return per_project.groupBy(root.alias("root")).agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("lines").alias("lines"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line) with its hour, first arrival and number of copies."""
    return lines.groupBy("dump_file", "line").agg(
        F.min("dump_hour").alias("dump_hour"),
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def daily_pages(lines: DataFrame) -> DataFrame:
    """Requests and bytes per (day, project, title), and the requests of each clock hour.

    A line delivered again for the same file and hour counts once. ``hourly``
    has 24 numbers, 0 where an hour has no requests.
    """
    parsed = parse_lines(lines.select("dump_file", "dump_hour", "line").distinct())
    hour = F.hour("dump_hour")
    hourly = [F.sum(F.when(hour == h, F.col("num_requests")).otherwise(0)) for h in range(24)]
    return parsed.groupBy(F.to_date("dump_hour").alias("day"), "project_name", "page_title").agg(
        F.sum("num_requests").alias("requests"), F.sum("content_size").alias("bytes"), F.array(*hourly).alias("hourly")
    )


def canonical_title(title: Column) -> Column:
    """A page title with its percent-encoded bytes decoded once and spaces as underscores.

    A ``%`` without two hexadecimal digits stays. A title whose bytes are not UTF-8
    stays as it was logged.
    """
    pieces = F.regexp_extract_all(title, F.lit("%[0-9A-Fa-f]{2}|%|[^%]+"), F.lit(0))
    digits = F.transform(pieces, lambda p: F.when(p.startswith("%") & (F.length(p) == 3), F.substring(p, 2, 2)).otherwise(F.hex(p)))
    decoded = F.unhex(F.array_join(digits, "")).cast("string")
    plain = F.when(F.contains(title, F.lit("%")) & F.is_valid_utf8(decoded), decoded).otherwise(title)
    return F.when(F.is_valid_utf8(title), F.translate(plain, " ", "_")).otherwise(title)


def canonical_pages(lines: DataFrame) -> DataFrame:
    """Requests and bytes of each page over all spellings of its title, repeated deliveries counted once.

    Rows are summed per logged title first, so each spelling is decoded once.
    """
    once = parse_lines(lines.select("dump_file", "dump_hour", "line").distinct())
    logged = once.groupBy("project_name", "page_title").agg(F.sum("num_requests").alias("requests"), F.sum("content_size").alias("bytes"))
    return logged.groupBy("project_name", canonical_title(F.col("page_title")).alias("page_title")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
    )


def write_daily_pages(lines: DataFrame, path: str) -> None:
    """Write the daily page table, one folder per day.

    Rows are dealt by range, so a busy day is written by many tasks and each
    file covers few projects.
    """
    keys = ["day", "project_name", "page_title"]
    pages = daily_pages(lines).repartitionByRange(*keys).sortWithinPartitions(*keys)
    pages.write.partitionBy("day").parquet(path)


def read_daily_pages(spark: SparkSession, path: str) -> DataFrame:
    """The daily page table written by :func:`write_daily_pages`."""
    columns = [c.split()[0] for c in DAILY_SCHEMA.split(", ")]
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*columns)


def rising_pages(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day and project, the ``k`` pages whose requests grew most since the day before.

    A page without a row on the day before had 0 requests; days that do not
    follow a logged day are left out.
    """
    page = Window.partitionBy("project_name", "page_title").orderBy("day")
    day_before = F.lag("day").over(page) == F.date_sub("day", 1)
    previous = F.when(day_before, F.lag("requests").over(page)).otherwise(0)
    grown = (
        daily.select("day", "project_name", "page_title", "requests", previous.alias("previous_requests"))
        .withColumn("gain", F.col("requests") - F.col("previous_requests"))
        .where("gain > 0")
    )
    # one row per calendar day of the log
    comparable = F.broadcast(daily.select(F.date_add("day", 1).alias("day")).distinct())
    ranked = top_k_per_group(
        grown.join(comparable, "day", "left_semi"), ["day", "project_name"], [F.desc("gain"), F.asc("page_title")], k
    )
    return ranked.select("day", "project_name", "rank", "page_title", "requests", "previous_requests", "gain")


def approx_distinct_pages(parsed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact lines and an HLL estimate of distinct titles per project.

    Each task builds one sketch per project and only sketches are shuffled,
    so the cost does not grow with the number of distinct titles.
    """
    return parsed.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("page_title"), lg_k)).alias("distinct_titles"),
    )


def requests_quantiles(parsed: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of requests per log row, per project."""
    return approx_quantiles(parsed, ["project_name"], "num_requests", {"p50": 0.5, "p99": 0.99}, count_col="lines")


def file_arrivals(lines: DataFrame) -> DataFrame:
    """Per hourly file: its hour, rows, first and last arrival and delay in hours."""
    per_file = lines.groupBy("dump_file").agg(
        F.min("dump_hour").alias("dump_hour"),
        F.count(F.lit(1)).alias("rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    # Exact differences of zone-less timestamps, whatever the session time zone.
    late = wall_clock_micros("first_arrival") - wall_clock_micros("dump_hour") - F.lit(3_600_000_000)
    return per_file.withColumn("delay_hours", late / F.lit(3.6e9))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw hourly log files (``pagecounts-YYYYMMDD-HH0000``) as log rows.

    The file name gives ``dump_file`` and ``dump_hour``; the file's
    modification time (as UTC wall-clock time) stands for its arrival.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
    return raw.select(
        "dump_file", hour_of_dump_file(F.col("dump_file")).alias("dump_hour"),
        instant_as_wall_clock("arrived_at").alias("arrived_at"), "line",
    )


def hour_of_dump_file(name: Column) -> Column:
    """The hour a ``pagecounts-YYYYMMDD-HH0000`` file covers, or null for other names.

    Built from the name's fields as a zone-less timestamp, so no session
    time zone (or daylight-saving gap) shifts it.
    """
    stamp = F.regexp_extract(name, r"pagecounts-([0-9]{8}-[0-9]{2})", 1)

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).try_cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), F.lit(0), F.lit(0))

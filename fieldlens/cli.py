"""Command-line entry points.

    python -m fieldlens flight-delay --folder DIR --files 2003.csv 2004.csv [--save-model PATH]
    python -m fieldlens flight-score --model PATH --folder DIR --files 2008.csv --output PATH
    python -m fieldlens flights-clean --folder DIR --files 2003.csv --output PATH
    python -m fieldlens flight-archive --folder DIR --files 2003.csv --table PATH
    python -m fieldlens flight-correlations --folder DIR --files 2003.csv --output PATH
    python -m fieldlens pagecount-report --log PATH [--prefix en] [--strict]
    python -m fieldlens panel-prepare --csv PATH --output PATH [--rejected PATH]
    python -m fieldlens panel-merge --csv PATH --table PATH
    python -m fieldlens job NAME --tables DIR [--set PARAMETER=VALUE ...] [--output PATH]
    python -m fieldlens list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldlens import jobs
from fieldlens.operators import modelling
from fieldlens.plans import flight_model, flights, pagecounts, panel
from fieldlens.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _parameters(job, settings: list[str]) -> dict:
    """``PARAMETER=VALUE`` texts as the job's arguments; repeating a list parameter adds to it."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values: dict = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if name not in known or not given:
            raise ValueError(f"{setting!r} is not PARAMETER=VALUE with a parameter of {list(known)}")
        if str(known[name].annotation).startswith("list"):
            values.setdefault(name, []).append(value)
        else:
            default = known[name].default
            values[name] = type(default)(value) if default is not None else value
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldlens")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    delay = sub.add_parser("flight-delay", help="clean yearly flight CSV files and report the forest's held-out RMSE")
    delay.add_argument("--folder", required=True)
    delay.add_argument("--files", nargs="+", required=True)
    delay.add_argument("--seed", type=int, default=flight_model.DEFAULT_SEED)
    delay.add_argument("--save-model", default=None, help="save the fitted forest here for later scoring")

    score = sub.add_parser("flight-score", help="predict arrival delays of yearly CSV files with a saved forest")
    score.add_argument("--model", required=True)
    score.add_argument("--folder", required=True)
    score.add_argument("--files", nargs="+", required=True)
    score.add_argument("--output", required=True)

    clean = sub.add_parser("flights-clean", help="clean yearly flight CSV files into a Parquet table")
    clean.add_argument("--folder", required=True)
    clean.add_argument("--files", nargs="+", required=True)
    clean.add_argument("--output", required=True)
    clean.add_argument("--rejected", default=None, help="also write rejected records here")

    archive = sub.add_parser("flight-archive", help="add yearly flight CSV files to a lasting table with record numbers")
    archive.add_argument("--folder", required=True)
    archive.add_argument("--files", nargs="+", required=True)
    archive.add_argument("--table", required=True)

    correlations = sub.add_parser("flight-correlations", help="write the correlation of every pair of model features as JSON")
    correlations.add_argument("--folder", required=True)
    correlations.add_argument("--files", nargs="+", required=True)
    correlations.add_argument("--output", required=True)

    report = sub.add_parser("pagecount-report", help="lines, projects and prefix bytes of raw page-view logs")
    report.add_argument("--log", required=True)
    report.add_argument("--prefix", default=pagecounts.DEFAULT_PREFIX)
    report.add_argument("--strict", action="store_true", help="fail on the first malformed line")
    report.add_argument("--top", type=int, default=5, help="also show the top rows by bytes")

    prep = sub.add_parser("panel-prepare", help="prepare the country-by-day panel from CSV exports")
    prep.add_argument("--csv", required=True)
    prep.add_argument("--output", required=True)
    prep.add_argument("--rejected", default=None, help="also write rows with unreadable dates here")

    merge = sub.add_parser("panel-merge", help="merge a release of the indicator export into a lasting table")
    merge.add_argument("--csv", required=True)
    merge.add_argument("--table", required=True)

    job = sub.add_parser("job", help="run one job over a folder of Parquet tables")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True)
    job.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE", dest="settings",
                     help="a parameter of the job, such as measure=black; repeat it for more, or for lists")
    job.add_argument("--output", default=None, help="write the result as Parquet instead of showing it")

    sub.add_parser("list", help="list the jobs")

    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(len(n) for n in _job_names())
        for name in _job_names():
            summary = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            parameters = ", ".join(list(inspect.signature(getattr(jobs, name)).parameters)[2:])
            print(f"{name:<{width}}  {summary}" + (f" [{parameters}]" if parameters else ""))
        return 0

    if args.command == "job":
        try:
            parameters = _parameters(getattr(jobs, args.name), args.settings)
        except ValueError as error:
            parser.error(str(error))

    spark = build_session(master=args.master)
    if args.command == "flight-delay":
        raw = flights.read_flight_files(spark, args.folder, args.files)
        clean = flights.clean_flights(raw)
        fit = flight_model.fit_delay_forest(clean, seed=args.seed)
        flight_model.forest_report(fit).show(truncate=False)
        if args.save_model:
            modelling.save_forest(fit, clean, flight_model.SPEC, args.save_model)
    elif args.command == "flight-score":
        raw = flights.read_flight_files(spark, args.folder, args.files)
        scored = modelling.score_saved_model(flights.clean_flights(raw), args.model)
        scored.write.mode("errorifexists").parquet(args.output)
    elif args.command == "flights-clean":
        raw = flights.read_flight_files(spark, args.folder, args.files)
        flights.write_clean_flights(flights.clean_flights(raw), args.output)
        if args.rejected:
            flights.write_rejected_records(raw, args.rejected)
    elif args.command == "flight-archive":
        flights.import_flight_files(spark, args.folder, args.files, args.table)
    elif args.command == "flight-correlations":
        raw = flights.read_flight_files(spark, args.folder, args.files)
        flight_model.export_feature_correlations(flights.clean_flights(raw), args.output)
    elif args.command == "pagecount-report":
        lines = pagecounts.read_log_files(spark, args.log)
        if args.strict:
            pagecounts.parse_lines(lines, strict=True).write.format("noop").mode("overwrite").save()
        pagecounts.report(lines, args.prefix).show(truncate=False)
        pagecounts.top_pages(pagecounts.parse_lines(lines), args.prefix, args.top).show(truncate=False)
    elif args.command == "panel-prepare":
        panel.write_prepared(panel.read_export_csv(spark, args.csv), args.output, args.rejected)
    elif args.command == "panel-merge":
        panel.merge_release_into(spark, args.table, panel.read_export_csv(spark, args.csv))
    elif args.command == "job":
        result = getattr(jobs, args.name)(spark, args.tables, **parameters)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

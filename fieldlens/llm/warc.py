"""Web archives (WARC) with deduplicated payloads, and a global index over all of them."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.storage import store

BREAK = "\r\n"
#: Beyond this many repeated payloads their table is joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 500_000
#: Ids are text on their way, because pandas would turn nullable numbers into floating point.
CAPTURE = "url_key string, captured_at string, page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column: four base-32 digits for every five hexadecimal ones."""
    hexadecimal = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _first_responses(pages: DataFrame, least_bytes: int, path: str) -> DataFrame:
    """For each payload that occurs more than once: its digest and the largest page_id that has it."""
    repeated = (
        pages.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest").agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .filter("pages > 1").drop("pages")
    )
    repeated = store(repeated, path)
    return F.broadcast(repeated) if repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else repeated


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK)), F.lit(""))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_bytes: int = 0,
    archive_records: int = 2000,
) -> str:
    """Write one WARC/1.1 record per page to compressed archives below ``folder``; return their path.

    ``pages`` needs ``page_id``, ``url`` and ``html``; null html is an empty
    payload, a null url leaves the target out, white space and control characters in urls are
    escaped. Of pages with equal payloads of ``least_bytes`` or more, the one with
    the largest page_id is a full response and the others are revisits that refer
    to it. Rows that share both page_id and payload are all full responses or all revisits.
    An archive holds at most ``archive_records`` records, which bounds what a
    reader keeps in memory.
    """
    when = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), payload_digest(payload.cast("binary")).alias("payload_digest"),
    )
    repeated = _first_responses(pages.drop("url", "html"), least_bytes, f"{folder}/repeated")
    refers_to = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("response") != F.col("page_id")), F.col("response"))
    pages = pages.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        _header("Content-Length", F.col("payload_bytes")), F.lit(BREAK),
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Date", F.lit(when)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        _header("Content-Length", F.octet_length("block")),
        F.lit(BREAK), F.col("block"), F.lit("\r\n\r"),  # the writer ends each record with the last line feed
    )
    (
        pages.withColumn("block", block).select(record.alias("value"))
        .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", archive_records)
        .text(f"{folder}/archives")
    )
    return f"{folder}/archives"


def url_key(url: str) -> str:
    """Sort key of a url: host labels from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.decode().lower(): value.strip().decode() for name, _, value in pairs}


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Yield (record headers, HTTP headers, payload) of an uncompressed archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        record = _headers(archive[at:end])
        begin, at = end + 4, end + 4 + int(record["content-length"])
        http, _, payload = archive[begin:at].partition(b"\r\n\r\n")
        yield record, _headers(http), payload
        at += 4


def _page(uri: str | None) -> str | None:
    return uri.removeprefix("<urn:page:").removesuffix(">") if uri else None


def _sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One run per archive: its captures in the order of the index."""
    columns = [field.split()[0] for field in CAPTURE.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            run = []
            for record, http, payload in read_records(gzip.decompress(content)):
                full = record["warc-type"] == "response"
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else record["warc-payload-digest"][5:]
                url = record.get("warc-target-uri")
                run.append((
                    url_key(url or ""), record["warc-date"], _page(record.get("warc-record-id")), url,
                    len(payload) if full else int(http["content-length"]), digest, record["warc-type"], _page(record.get("warc-refers-to")),
                ))
            run.sort(key=capture_order)
            yield pd.DataFrame(run, columns=columns)


def capture_order(capture: tuple) -> tuple:
    """Sort by url key, time and page; a missing page comes first."""
    return capture[0], capture[1], capture[2] is not None, int(capture[2] or 0)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Inner node k keeps the run that lost the match at k; node 0 has the winner. After
    the winner's head is taken, only the matches on its way up are played again.
    """
    count = len(runs)
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads]
    keys = [None if row is None else capture_order(row) for row in current]

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    losers, winner = [0] * count, list(range(-count, count))
    for node in range(count - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        a, b = (a, b) if beats(a, b) else (b, a)
        winner[node], losers[node] = a, b
    best = winner[1] if count > 1 else 0
    while count and current[best] is not None:
        yield current[best]
        current[best] = next(heads[best], None)
        keys[best] = None if current[best] is None else capture_order(current[best])
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merger(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the sorted stretches in which the rows of one key range arrive."""
    runs: list[list[tuple]] = []
    columns, last = None, None
    for batch in batches:
        columns = batch.columns
        for row in batch.itertuples(index=False, name=None):
            key = capture_order(row)
            if last is None or key < last:
                runs.append([])
            runs[-1].append(row)
            last = key
    merged = merge_runs(runs)
    while rows := list(islice(merged, 10_000)):
        yield pd.DataFrame(rows, columns=columns)


def capture_index(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Index every capture of the archives, globally ordered by url key, time and page.

    Each archive is read and checked by one task, which writes its captures as a
    sorted run; payload size and digest of full responses are taken from the
    payload itself. Runs are then cut into key ranges, and each range merges its
    stretches with a tree of losers. Row order within and across the
    partitions of the result is the order of the index.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("content")
    runs = store(files.mapInPandas(_sorted_runs, CAPTURE), f"{folder}/runs")
    ranges = runs.repartitionByRange("url_key", "captured_at", F.col("page_id").cast("long"))
    return ranges.mapInPandas(_merger, CAPTURE).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "refers_to")}
    )

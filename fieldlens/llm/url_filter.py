"""Allow and block urls by host and path, with Bloom filter cascades in place of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.storage import new_folder, store

#: Keys up to which every task holds the filters of a list (8 bytes a key); larger lists are joined.
FILTERED_KEYS = 250_000
#: Bits that a key sets in its word of 64. With one word for each key, about one foreign key in 50,000 passes.
KEY_BITS = 8
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: str | Column) -> dict[str, Column]:
    """``host`` (A-Z in lower case, with any port) and ``path`` of a url; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))}


class BloomFilter:
    """Bits of a set of keys in a one-row table: an array with one 64-bit word for each key."""

    def __init__(self, keys: DataFrame, count: int, seed: int, path: str) -> None:
        self.words, self.seed = count, seed
        bits = keys.select(self._word(F.col("key")).alias("word"), self._mask(F.col("key")).alias("bits"))
        empty = keys.sparkSession.range(count).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        merged = bits.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
        self.table = store(merged.agg(F.transform(in_order, lambda x: x["bits"]).alias("bits")), path)

    def _word(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed)), F.lit(self.words).cast("long"))

    def _mask(self, key: Column) -> Column:
        places = F.xxhash64(F.lit(self.seed), key)
        one = F.lit(1).cast("long")
        bits = [F.call_function("shiftleft", one, F.shiftright(places, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(KEY_BITS)]
        return reduce(Column.bitwiseOR, bits)

    def may_hold(self, key: Column) -> Column:
        """True for every key of the set and for few others."""
        mask = self._mask(key)
        return F.get(self.table.scalar(), self._word(key).cast("int")).bitwiseAND(mask) == mask


class FilterCascade:
    """Exact membership in a list, for the keys of a known universe.

    The first filter holds the listed keys, the second those of the universe that
    pass the first wrongly, the third the listed keys that pass the second, and so
    on until nothing passes wrongly. A key is listed if an odd number of filters
    lets it pass before one refuses it; ``complete`` tells whether all levels
    stayed within ``most`` keys.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, most: int, folder: str) -> None:
        self.filters: list[BloomFilter] = []
        inside, outside = listed, None
        while (count := inside.count()) and count <= most:
            number = len(self.filters)
            self.filters.append(BloomFilter(inside, count, number, f"{folder}/filter-{number}"))
            passes = self.filters[-1].may_hold(F.col("key"))
            if outside is None:  # grouped with the list, its own keys drop out of those that pass
                passing = universe.where(passes).select("key", F.lit(False).alias("listed"))
                both = passing.unionByName(listed.select("key", F.lit(True).alias("listed")))
                wrong = both.groupBy("key").agg(F.max("listed").alias("listed")).where(~F.col("listed")).select("key")
            else:
                wrong = outside.where(passes)
            inside, outside = store(wrong, f"{folder}/wrong-{number}"), inside
        self.complete = not count

    def holds(self, key: Column) -> Column:
        """Whether ``key``, one of the universe, is listed."""
        result = F.lit(len(self.filters) % 2 == 1)
        for number in range(len(self.filters) - 1, -1, -1):
            result = F.when(self.filters[number].may_hold(key), result).otherwise(F.lit(number % 2 == 1))
        return result


def _keys(shapes: list[tuple[int, int]]) -> list[Column]:
    """The key a url has for each shape of rule: so many labels of its host, so many characters of its path."""
    labels = F.size(F.split("host", r"\."))
    return [
        F.when((labels >= n) & (F.length("path") >= m), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)))
        for n, m in shapes
    ]


def _judged_by_join(urls: DataFrame, keys: list[Column], listed: DataFrame) -> DataFrame:
    """Add ``rule`` and its ``listed`` verdict by joins, each distinct host and path once."""
    found = (
        urls.select("host", "path").distinct().select("host", "path", F.posexplode(F.array(*keys)).alias("place", "key"))
        .join(listed.select("key", "verdict"), "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("key"), -F.col("place"), "key", "verdict")).alias("best"))
    )
    return urls.join(found, ["host", "path"], "left").select(*urls.columns, F.col("best.key").alias("rule"), F.col("best.verdict").alias("listed"))


def _judged_by_cascades(urls: DataFrame, keys: list[Column], cascades: dict[str, FilterCascade]) -> DataFrame:
    """Add ``rule`` and its ``listed`` verdict row by row."""
    urls = urls.select("*", *[key.alias(f"key_{k}") for k, key in enumerate(keys)])
    matches = []
    for k in range(len(keys)):
        key, verdict = F.col(f"key_{k}"), F.lit(None).cast("string")
        for name, cascade in cascades.items():
            verdict = F.when(cascade.holds(key), F.lit(name)).otherwise(verdict)
        matches.append(F.when(key.isNotNull(), F.struct(F.length(key).alias("length"), F.lit(-k).alias("place"), key.alias("key"), verdict.alias("verdict"))))
    found = F.array_max(F.filter("matches", lambda match: match["verdict"].isNotNull()))
    return (
        urls.withColumn("matches", F.array(*matches)).withColumn("best", found)
        .select("page_id", "host", "path", F.col("best.key").alias("rule"), F.col("best.verdict").alias("listed"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", filtered_keys: int = FILTERED_KEYS) -> DataFrame:
    """Decide for the url of every page whether to allow or block it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    fits the urls of its host and of all subdomains whose path starts with its own;
    the longest one decides, at equal length that with the longer host. A url
    without a rule gets ``default``.

    Each url has one key for every combination of host labels and path length that
    occurs among the rules. All these keys are the universe of two filter cascades,
    one for each verdict, so a look-up is exact and joins nothing. Where a filter
    would take more than ``filtered_keys`` keys, the rules are joined instead.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns one
    row per input row: page_id, host, path, rule (its host and path; null without
    one) and verdict. Null urls and those without ``://`` have an empty host and
    path. Rules without a host or with a path that doesn't start with a slash fit
    nothing, unless the path is empty, which fits all; of two verdicts on the same
    host and path, block counts.
    """
    folder = new_folder(pages.sparkSession, "url-filter")
    usable = "host <> '' and (path = '' or path like '/%') and verdict in ('allow', 'block')"
    listed = store(
        rules.where(usable).groupBy(F.concat("host", "path").alias("key"), "host", "path").agg(F.max("verdict").alias("verdict")),
        f"{folder}/rules",
    )
    shape = [F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("characters")]
    shapes = [tuple(row) for row in listed.select(*shape).distinct().orderBy(F.desc("labels"), F.desc("characters")).collect()]
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), *[c.alias(name) for name, c in host_and_path("url").items()])
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = _keys(shapes)
    universe = urls.select(F.explode(F.array(*keys)).alias("key")).where("key is not null")
    cascades = {
        name: FilterCascade(listed.where(F.col("verdict") == name).select("key"), universe, filtered_keys, f"{folder}/{name}")
        for name in ("allow", "block")
    }
    if all(cascade.complete for cascade in cascades.values()):
        judged = _judged_by_cascades(urls, keys, cascades)
    else:
        judged = _judged_by_join(urls, keys, listed)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("listed", F.lit(default)).alias("verdict"))

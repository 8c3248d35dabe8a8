"""Group near-duplicate embeddings by searching a small-world graph in every shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.components import connected_components
from fieldlens.llm.storage import new_folder, store
from fieldlens.llm.vector_graph import VectorGraph, random_order

#: Cosines this far below the threshold are computed again in double precision.
MARGIN = 1e-4


def _unit(packed: pd.Series) -> np.ndarray:
    vectors = np.stack([np.frombuffer(x, np.float64) for x in packed])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares could overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [np.asarray(x, np.float64).tobytes() for x in batch["embedding"]]})


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """Index one shard: its ids, unit vectors and layers of links."""
    group = group.iloc[random_order(group["vec_id"].to_numpy())]
    vectors = _unit(group["vector"])
    # a single vector has nothing to be linked with
    layers = VectorGraph.build(vectors.astype(np.float32)).layers if len(group) > 1 else []
    return pd.DataFrame({
        "size": group["size"].iloc[:1].to_numpy(), "shard": group["shard"].iloc[:1].to_numpy(), "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "layers": [[layer.astype(np.int32).tobytes() for layer in layers]],
    })


class ShardSearch:
    """Links between a block of queries and the vectors of one shard."""

    def __init__(self, index: pd.Series, least: float, recall: float, width: int, audited: int) -> None:
        self.ids = np.frombuffer(index["ids"], np.int64)
        self.vectors = np.frombuffer(index["vectors"], np.float64).reshape(len(self.ids), -1)
        layers = [np.frombuffer(x, np.int32).reshape(len(self.ids), -1).astype(np.int64) for x in index["layers"]]
        self.graph = VectorGraph(self.vectors.astype(np.float32), layers)
        self.least, self.recall, self.width, self.audited = least, recall, width, audited

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (query, vector) found by the graph, and the queries whose whole beam linked."""
        found, near = self.graph.search(queries.astype(np.float32), width)
        row, place = np.nonzero((found >= 0) & (near >= self.least - MARGIN))
        column = found[row, place]
        exact = np.einsum("kd,kd->k", queries[row], self.vectors[column]) >= self.least
        row, column = row[exact], column[exact]
        return row, column, np.bincount(row, minlength=len(queries)) >= min(width, len(self.ids)) - 1

    def links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs with enough cosine, as far as the audited recall goes.

        A query whose beam is full of links gets a beam four times as wide; once
        that would cover a quarter of the shard, it is compared with all of it.
        """
        rows, columns = [], []
        todo, width = np.arange(len(queries)), self.width
        while len(todo) and 4 * width < len(self.ids):
            row, column, full = self._walk(queries[todo], width)
            settled = ~full[row]
            rows.append(todo[row[settled]])
            columns.append(column[settled])
            todo, width = todo[full], 4 * width
        for k in range(0, len(todo), 256):
            row, column = np.nonzero(queries[todo[k : k + 256]] @ self.vectors.T >= self.least)
            rows.append(todo[k + row])
            columns.append(column)
        return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *columns])

    def _near_copies(self) -> np.ndarray:
        """Some of the shard's vectors, moved a little, so that each has a link to be found."""
        some = self.vectors[:: max(1, len(self.vectors) // self.audited)]
        moved = np.random.default_rng(1).normal(size=some.shape)
        moved -= np.einsum("kd,kd->k", moved, some)[:, None] * some
        moved /= np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-300)
        cosine = (1 + self.least) / 2
        return cosine * some + np.sqrt(1 - cosine**2) * moved

    def audit(self, ids: np.ndarray, queries: np.ndarray) -> None:
        """Widen the beam until enough links are found, of some queries and of near copies from the shard."""
        step = max(1, len(queries) // self.audited)
        copies = self._near_copies()
        ids = np.concatenate([ids[::step], np.full(len(copies), -1)])
        known = np.concatenate([np.ones(len(ids) - len(copies), bool), np.zeros(len(copies), bool)])
        some = np.concatenate([queries[::step], copies])

        def others(row: np.ndarray, column: np.ndarray) -> int:
            return int((~known[row] | (ids[row] != self.ids[column])).sum())

        expected = others(*np.nonzero(some @ self.vectors.T >= self.least))
        while others(*self.links(some)) < self.recall * expected:
            self.width *= 2


def _searcher(least: float, recall: float, width: int, audited: int) -> Callable:
    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(queries), np.int64)
        if not len(queries) or not len(index):
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        shard = ShardSearch(index.iloc[0], least, recall, width, audited)
        ids, vectors = queries["vec_id"].to_numpy(np.int64), _unit(queries["vector"])
        shard.audit(ids, vectors)
        nodes, at = np.unique(np.concatenate([ids, shard.ids]), return_inverse=True)
        root = np.arange(len(nodes))
        rows_at_once = max(16, min(512, (1 << 25) // len(shard.ids)))
        for k in range(0, len(ids), rows_at_once):
            row, column = shard.links(vectors[k : k + rows_at_once])
            other = ids[k + row] != shard.ids[column]
            row, column = k + row[other], column[other]
            counts += np.bincount(row, minlength=len(ids))
            row, column = at[row], at[len(ids) + column]
            while (root[row] != root[column]).any():
                least_root = np.minimum(root[row], root[column])
                np.minimum.at(root, root[row], least_root)
                np.minimum.at(root, root[column], least_root)
                root = root[root]
        while (root != root[root]).any():
            root = root[root]
        joined = np.flatnonzero(root != np.arange(len(nodes)))
        linked = np.flatnonzero(counts)
        return pd.DataFrame({
            "a": np.concatenate([nodes[joined], ids[linked]]), "b": np.concatenate([nodes[root[joined]], ids[linked]]),
            "links": np.concatenate([np.zeros(len(joined), np.int64), counts[linked]]),
        })

    return search


def near_duplicates(
    embeddings: DataFrame,
    least_cosine: float = 0.9,
    recall: float = 0.98,
    width: int = 32,
    audited: int = 32,
    shards: int = 8,
    shard_bytes: int = 128 << 20,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Link vectors with cosine ``least_cosine`` or more and group them over their links.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers). Vectors
    are dealt over ``shards`` shards, or more where these would exceed
    ``shard_bytes``; each shard becomes a hierarchical small-world graph that all
    vectors search in blocks of ``block_bytes``. Every block audits ``audited`` of
    its queries and as many near copies of the shard's vectors against the whole
    shard, and widens its beam until ``recall`` of their links are found. Links are
    verified in double precision.

    Returns one row per input row: vec_id, n_links (other vectors linked), component_id
    (smallest vec_id reachable) and kept (whether it is that one). Vectors that are
    null, empty, zero or have null or non-finite components link with nothing, and so do
    rows without vec_id. Vectors of different lengths don't link. Rows that share a
    vec_id count as one vector.
    """
    spark = embeddings.sparkSession
    folder = new_folder(spark, "embedding-dedup")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    packed = store(usable.dropDuplicates(["vec_id"]).mapInPandas(_pack, "vec_id long, vector binary"), f"{folder}/vectors")
    packed = packed.withColumn("size", F.length("vector"))
    total = packed.agg(F.sum("size")).first()[0] or 0
    shards, blocks = max(shards, -(-total // shard_bytes)), max(1, -(-total // block_bytes))
    index = store(
        packed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
        .groupBy("size", "shard")
        .applyInPandas(_build, "size int, shard long, ids binary, vectors binary, layers array<binary>"),
        f"{folder}/index",
    )
    each_shard, each_block = F.expr(f"sequence(0L, {shards - 1}L)"), F.expr(f"sequence(0L, {blocks - 1}L)")
    queries = packed.select(
        "vec_id", "vector", "size", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"),
        F.explode(each_shard).alias("shard"),
    )
    found = store(
        queries.groupBy("size", "shard", "block")
        .cogroup(index.withColumn("block", F.explode(each_block)).groupBy("size", "shard", "block"))
        .applyInPandas(_searcher(least_cosine, recall, width, audited), "a long, b long, links long"),
        f"{folder}/found",
    )
    groups = connected_components(found.filter("links = 0").select("a", "b"), f"{folder}/components")
    counts = found.filter("links > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
        )
    )

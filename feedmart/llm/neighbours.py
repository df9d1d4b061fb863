"""Approximate nearest neighbours in learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, which is cut into balanced parts
with few links between them. A small classifier then learns to tell a vector's part. It sends every
vector to its most probable part and every query to several of them, where all vectors are compared
exactly (the method of Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample only shapes the partition. Every vector is indexed, and parts that hold many vectors are
searched in slices, so that no task has to hold a whole part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import run_dir, saved

SAMPLE = 8_000
GRAPH_NEIGHBOURS = 10
PART_SAMPLE = 250
HIDDEN_UNITS = 64
# A query is sent to the most probable parts until their probabilities reach this sum.
ROUTED = 0.995
SLICE = 4_000
QUERY_BLOCK = 256


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Null, zero and empty vectors, those with null or non-finite components, and rows without an id
    are left out. So are vectors whose length isn't the most common one.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where("id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (width.width if width else 0))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of two small blocks; exact enough to choose candidates by."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest other points of each point."""
    out = np.empty((len(points), k), np.int64)
    for at in range(0, len(points), 512):
        near = squared_distances(points[at : at + 512], points)
        near[np.arange(len(near)), np.arange(at, at + len(near))] = np.inf
        out[at : at + 512] = np.argpartition(near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few links between them.

    Starts from halving along the widest direction, then points move, strongest wish first, to the
    part that most of their neighbours are in, as long as it has room.
    """
    part = np.zeros(len(points), np.int64)
    groups = [np.arange(len(points))]
    while len(groups) < parts:
        groups.sort(key=len)
        members = groups.pop()
        inner = points[members] - points[members].mean(axis=0)
        direction = np.linalg.svd(inner.T @ inner)[0][:, 0]
        order = members[np.argsort(inner @ direction, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for k, members in enumerate(groups):
        part[members] = k
    room = int(np.ceil(len(points) / parts * slack))
    for _ in range(20):
        votes = np.zeros((len(points), parts))
        np.add.at(votes, (np.repeat(np.arange(len(points)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(points)), wish] - votes[np.arange(len(points)), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[wish[i]] < room:
                size[part[i]] -= 1
                size[wish[i]] += 1
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each vector's probability for every part."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        hidden = np.maximum(((points - self.centre) / self.scale) @ self.layers[0] + self.layers[1], 0)
        score = hidden @ self.layers[2] + self.layers[3]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def fit_router(points: np.ndarray, wanted: np.ndarray, rounds: int = 60, seed: int = 3) -> Router:
    """Fit the network to ``wanted``, the share of each point's neighbours in every part."""
    rng = np.random.default_rng(seed)
    width, parts = points.shape[1], wanted.shape[1]
    centre = points.mean(axis=0)
    router = Router(centre, float((points - centre).std()) or 1.0, [
        rng.normal(0, np.sqrt(2 / width), (width, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS), rng.normal(0, 0.1, (HIDDEN_UNITS, parts)), np.zeros(parts),
    ])
    x = (points - centre) / router.scale
    first, second = ([np.zeros_like(w) for w in router.layers] for _ in range(2))
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            hidden = np.maximum(x[batch] @ router.layers[0] + router.layers[1], 0)
            error = (router.probabilities(points[batch]) - wanted[batch]) / len(batch)
            back = (error @ router.layers[2].T) * (hidden > 0)
            step += 1
            for k, g in enumerate((x[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                router.layers[k] -= 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return router


def learn_router(rows: DataFrame, sample: int) -> Router | None:
    """Partition a sample of at most ``sample`` vectors, chosen by hash, and learn to tell its parts."""
    total = rows.count()
    if not total:
        return None
    chosen = rows.select("id", "vector").where(F.rand(11) < 1.2 * sample / total) if total > 2 * sample else rows
    points = np.array([r.vector for r in chosen.orderBy(F.xxhash64("id"), "id").limit(sample).collect()])
    parts = min(len(points) // PART_SAMPLE, 256)
    if parts < 2:
        return Router(np.zeros(points.shape[1]), 1.0, [np.zeros((points.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    graph = neighbour_graph(points, GRAPH_NEIGHBOURS)
    part = balanced_parts(points, graph, parts)
    wanted = np.zeros((len(points), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(points)), GRAPH_NEIGHBOURS), part[graph].ravel()), 1 / (GRAPH_NEIGHBOURS + 1))
    wanted[np.arange(len(points)), part] += 1 / (GRAPH_NEIGHBOURS + 1)
    return fit_router(points, wanted)


def nearest_neighbours(
    vectors: DataFrame, queries: str, k: int = 10, id: str = "vec_id", vector: str = "embedding", sample: int = SAMPLE, routed: float = ROUTED
) -> DataFrame:
    """The ``k`` vectors found nearest to every row where the SQL condition ``queries`` holds.

    ``queries`` reads the id as ``id``. Nearness is the Euclidean distance; a row is no neighbour of
    itself, equal distances rank the smaller id first, and repeated ids count once. Returns
    ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the exact distance. ``usable``
    says which vectors take part.
    """
    folder = run_dir(vectors.sparkSession, "neighbours")
    rows = saved(usable(vectors, id, vector).dropDuplicates(["id"]), folder, "vectors")
    kind = rows.schema["id"].dataType.simpleString()
    router = learn_router(rows, sample)
    empty = f"query_id {kind}, rank int, {id} {kind}, score double"
    if router is None:
        return vectors.sparkSession.createDataFrame([], empty)

    def placed(frames):
        for frame in frames:
            yield frame.assign(part=router.probabilities(np.stack(frame["vector"].to_numpy())).argmax(axis=1))

    def sent(frames):
        for frame in frames:
            chance = router.probabilities(np.stack(frame["vector"].to_numpy()))
            order = np.argsort(-chance, axis=1, kind="stable")
            sure = np.take_along_axis(chance, order, axis=1)
            held = members[order]
            # On to the next part also while those before hold too few others than the query itself.
            row, at = np.nonzero((np.cumsum(sure, axis=1) - sure < routed) | (np.cumsum(held, axis=1) - held <= k))
            yield frame.iloc[row].assign(part=order[row, at])

    schema = f"id {kind}, vector array<double>, part int"
    index = saved(rows.mapInPandas(placed, schema), folder, "index")

    # A part is searched in slices of its vectors by blocks of its queries, each pair in one task.
    sizes = index.groupBy("part").agg(F.count("*").alias("members"), F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    sizes = saved(sizes, folder, "sizes")
    members = np.zeros(router.layers[3].size, np.int64)
    for r in sizes.collect():  # one row per part
        members[r.part] = r.members
    asked = rows.where(queries).mapInPandas(sent, schema)
    index = index.join(sizes, "part").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    held = index.groupBy("part", "slice").agg(F.collect_list(F.struct("id", "vector")).alias("held"))
    asked = asked.join(sizes, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "id", "vector")
    few = F.pmod(F.xxhash64("id"), F.ceil(F.count("*").over(Window.partitionBy("part", "slice")) / QUERY_BLOCK))
    blocks = asked.withColumn("block", few).groupBy("part", "slice", "block").agg(F.collect_list(F.struct("id", "vector")).alias("asked"))

    def search(frames):
        for frame in frames:
            for asked, held in zip(frame["asked"], frame["held"], strict=True):
                yield _nearest(asked, held, k)

    found = blocks.join(held, ["part", "slice"]).select("asked", "held")
    found = found.mapInPandas(search, f"query_id {kind}, id {kind}, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")


def _nearest(asked: list, held: list, k: int) -> pd.DataFrame:
    """The ``k`` nearest held vectors of every asked one, with exact distances."""
    ids = np.array([x["id"] for x in held])
    points, wanted = (np.array([x["vector"] for x in side]) for side in (held, asked))
    query = np.array([x["id"] for x in asked])
    near = squared_distances(wanted, points)
    near[query[:, None] == ids[None]] = np.inf
    out = []
    for q, row in enumerate(near):
        some = min(len(row), k)
        # The fast distances err by rounding; all that may tie with the last are compared exactly.
        bound = np.partition(row, some - 1)[some - 1] + 1e-9 * ((wanted[q] ** 2).sum() + 1)
        at = np.flatnonzero((row <= bound) & (row < np.inf))
        exact = np.sqrt(np.square(points[at] - wanted[q]).sum(axis=1))
        at, exact = at[order := np.lexsort((ids[at], exact))][:k], exact[order][:k]
        out.append(pd.DataFrame({"query_id": query[q], "id": ids[at], "score": exact}))
    return pd.concat(out)

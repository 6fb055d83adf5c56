"""Approximate nearest neighbours by cosine, on a pruned graph in each shard.

Vectors are dealt to shards of bounded size.  A shard links each vector to a
few others: a greedy search from the middle of the graph proposes candidates,
and pruning keeps a candidate only if no kept one is much nearer to it, so the
edges point in different directions.  The graphs are stored.  Every query walks
every shard's graph with a beam of the best vectors so far; queries do so in
blocks, so no group grows with their number.  What the shards find is ranked by the
exact cosine of the original vectors in double precision.

Vectors of equal direction are one node: all have the same cosine.  Of its rows
only the smallest ids can be among a query's nearest, so a direction that very
many rows share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

SHARD = 4096  # vectors
QUERIES = 4096  # that search a shard in one group, about
DEGREE = 24
BEAM = 64
RELAXED = 1.2  # a candidate goes if a kept one is this much nearer to it
DIGITS = 12  # decimals in which vectors of equal direction agree
TOGETHER = 256  # searches that advance side by side


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that each query finds, and their cosines.

    ``vectors`` and ``queries`` have length 1; ``edges`` holds each node's
    neighbours, -1 for none.  Missing results are -1.
    """
    n = len(queries)
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, [start, -1]] = True  # the last column stands for missing edges
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    ids[:, 0], near[:, 0], open_[:, 0] = start, queries @ vectors[start], True
    rows = np.arange(n)
    while len(rows):
        at = np.where(open_[rows], near[rows], -np.inf).argmax(axis=1)
        new = edges[ids[rows, at]]
        open_[rows, at] = False
        fresh = ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        score = np.einsum("qd,qed->qe", queries[rows], vectors[new])
        score[~fresh] = -np.inf
        all_near = np.hstack([near[rows], score])
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        pick = lambda x: np.take_along_axis(x, best, axis=1)
        near[rows] = pick(all_near)
        ids[rows] = np.where(near[rows] > -np.inf, pick(np.hstack([ids[rows], new])), -1)
        open_[rows] = pick(np.hstack([open_[rows], fresh])) & (near[rows] > -np.inf)
        rows = rows[open_[rows].any(axis=1)]
    return ids, near


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Diverse neighbours of each node among its candidates (-1: none)."""
    own = vectors[nodes]
    candidates = np.sort(candidates, axis=1)
    bad = (candidates < 0) | (candidates == nodes[:, None])
    bad[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    away = np.where(bad, np.inf, 2 - 2 * np.einsum("nd,ncd->nc", own, vectors[candidates]))
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    points = vectors[candidates]
    out, rows = np.full((len(nodes), degree), -1), np.arange(len(nodes))
    for k in range(degree):
        first = away.argmin(axis=1)
        left = away[rows, first] < np.inf
        if not left.any():
            break
        out[left, k] = candidates[left, first[left]]
        between = 2 - 2 * np.einsum("nd,ncd->nc", points[rows, first], points)
        away[left[:, None] & (RELAXED**2 * between <= away)] = np.inf
        away[rows, first] = np.inf
    return out


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of all nodes, and the node that searches start from."""
    n, rng = len(vectors), np.random.default_rng(seed)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    if n <= 2 * DEGREE:
        return np.tile(np.arange(n), (n, 1)), start
    edges = np.full((n, 2 * DEGREE), -1)
    edges[:, :DEGREE] = (np.arange(n)[:, None] + 1 + rng.choice(n - 1, DEGREE, replace=False)) % n
    order = rng.permutation(n)
    for i in range(0, n, TOGETHER):
        nodes = order[i : i + TOGETHER]
        found, _ = beam_search(vectors, edges, start, vectors[nodes], BEAM)
        kept = prune(vectors, nodes, np.hstack([found, edges[nodes]]), DEGREE)
        edges[nodes] = -1
        edges[nodes, :DEGREE] = kept
        # Each new edge also leads back; nodes with too many are pruned anew.
        back = pd.DataFrame({"of": kept.ravel(), "to": np.repeat(nodes, DEGREE)}).query("of >= 0")
        back["nth"] = back.groupby("of").cumcount()
        of = np.unique(back["of"])
        more = np.full((len(of), int(back["nth"].max()) + 1), -1)
        more[np.searchsorted(of, back["of"]), back["nth"]] = back["to"]
        both = -np.sort(-np.hstack([edges[of], more]), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        both = -np.sort(-both, axis=1)
        room = (both >= 0).sum(axis=1) <= 2 * DEGREE
        edges[of[room]] = both[room, : 2 * DEGREE]
        if not room.all():
            edges[of[~room]] = -1
            edges[of[~room], :DEGREE] = prune(vectors, of[~room], both[~room], DEGREE)
    return edges, start


def _unit(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    x = np.stack(rows.to_list()).astype(np.float64)
    return x, (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


_GRAPH = "dims int, shard int, ids binary, vectors binary, edges binary, start int"


def _stored_graph(nodes: pd.DataFrame) -> pd.DataFrame:
    """One shard's vectors and their graph, as a row."""
    nodes = nodes.sort_values("vec_id")
    exact, vectors = _unit(nodes["embedding"])
    edges, start = build_graph(vectors)
    ids = nodes["vec_id"].to_numpy(np.int64)
    row = (nodes["dims"].iat[0], nodes["shard"].iat[0], ids.tobytes(), exact.tobytes(), edges.astype(np.int32).tobytes(), start)
    return pd.DataFrame([row], columns=["dims", "shard", "ids", "vectors", "edges", "start"])


def _search(k: int):
    def run(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: [] for c in ("query_id", "vec_id", "score")})]
        if graphs.empty or queries.empty:
            return found[0]
        graph = graphs.iloc[0]
        ids = np.frombuffer(graph["ids"], np.int64)
        exact = np.frombuffer(graph["vectors"], np.float64).reshape(len(ids), -1)
        edges = np.frombuffer(graph["edges"], np.int32).reshape(len(ids), -1)
        length = np.linalg.norm(exact, axis=1)
        vectors = (exact / length[:, None]).astype(np.float32)
        for i in range(0, len(queries), TOGETHER):
            some = queries.iloc[i : i + TOGETHER]
            q, unit = _unit(some["embedding"])
            best, _ = beam_search(vectors, edges, graph["start"], unit, max(BEAM, 2 * k))
            best = best[:, : 2 * k]
            row, col = np.nonzero(best >= 0)
            at = best[row, col]
            dot = np.einsum("nd,nd->n", q[row], exact[at])
            score = dot / (np.linalg.norm(q[row], axis=1) * length[at])
            found.append(pd.DataFrame({"query_id": some["vec_id"].to_numpy()[row], "vec_id": ids[at], "score": score}))
        return pd.concat(found[1:])

    return run


def valid_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and embedding of the rows whose vector has a direction.

    Null, empty and zero vectors and those with a null or non-finite component
    are left out.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    return rows.where(v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", shard: int = SHARD, together: int = QUERIES) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score (cosine).  A query's own
    id is no neighbour of it; equal scores rank by vec_id; with fewer
    candidates than ``k`` all are returned.  Vectors are compared with others
    of their length only, those of ``valid_vectors`` alone take part, and an
    empty table gives no rows.
    """
    vectors = stored(valid_vectors(table, id_col, vector_col), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform(F.array(length), lambda n: F.transform("embedding", lambda x: F.round(x / n, DIGITS)))[0]
    directed = vectors.withColumn("direction", unit)
    # A query may itself be one of the k + 1 smallest ids of its direction.
    nth = F.row_number().over(Window.partitionBy("direction").orderBy("vec_id"))
    copies = directed.withColumn("nth", nth).where(F.col("nth") <= k + 1).withColumn("node", F.min("vec_id").over(Window.partitionBy("direction")))
    copies = stored(copies.drop("direction"), "nodes")
    nodes = copies.where("nth = 1").select("vec_id", "embedding", F.size("embedding").alias("length"))
    shards = stored(nodes.groupBy("length").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards")), "shards")
    nodes = nodes.join(shards, "length").select("vec_id", "embedding", F.col("length").alias("dims"), F.pmod(F.xxhash64("vec_id"), "shards").cast("int").alias("shard"))
    graphs = stored(nodes.groupBy("dims", "shard").applyInPandas(_stored_graph, _GRAPH), "graphs")
    asked = stored(valid_vectors(queries, id_col, vector_col), "queries")
    blocks = max(1, -(-asked.count() // together))
    asked = asked.withColumns({"length": F.size("embedding"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")}).join(shards, "length")
    asked = asked.select("vec_id", "embedding", F.col("length").alias("dims"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "block")
    searched = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    group = ["dims", "shard", "block"]
    found = searched.groupBy(*group).cogroup(asked.groupBy(*group)).applyInPandas(_search(k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank"), "found")
    rows = found.withColumnRenamed("vec_id", "node").join(copies.select("node", "vec_id"), "node").where(F.col("vec_id") != F.col("query_id"))
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(vectors: pd.DataFrame, queries: pd.DataFrame, k: int = 5) -> Iterator[tuple[int, list[int]]]:
    """All-with-all search over small tables, to measure what the graphs miss."""
    _, x = _unit(vectors["embedding"])
    _, q = _unit(queries["embedding"])
    for own, near in zip(queries["vec_id"], q @ x.T):
        order = np.lexsort((vectors["vec_id"], -near))
        yield own, [int(i) for i in vectors["vec_id"].to_numpy()[order] if i != own][:k]

"""Exact maximum inner product search with ball trees.

Vectors are dealt into shards and queries into blocks, both of bounded size.  One task searches one
shard for one block: it builds a ball tree and visits its leaves in the order of their upper
bounds until a bound falls below the query's k-th best score.  That score is shared: every query
is first searched in one shard, and the k-th score found there prunes all the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8192
BLOCK = 4096
LEAF = 128

FOUND = "query long, id long, score double"


def ball_leaves(vectors: np.ndarray) -> list[tuple[np.ndarray, list[tuple[np.ndarray, float]]]]:
    """The leaves of a ball tree: their rows, and the balls (centre, radius) from the root down.

    A ball is split at the median along the line between two distant members.
    """
    leaves = []

    def split(rows: np.ndarray, above: list[tuple[np.ndarray, float]]) -> None:
        own = vectors[rows]
        centre = own.mean(0)
        distance = np.sqrt(((own - centre) ** 2).sum(1))
        balls = [*above, (centre, float(distance.max()))]
        if len(rows) <= LEAF or distance.max() == 0:
            leaves.append((rows, balls))
            return
        one = own[distance.argmax()]
        other = own[((own - one) ** 2).sum(1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        split(rows[order[: len(rows) // 2]], balls)
        split(rows[order[len(rows) // 2 :]], balls)

    if len(vectors):
        split(np.arange(len(vectors)), [])
    return leaves


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int) -> pd.DataFrame:
    """Per query the ``k`` best rows other than its own that score at least ``floor``; ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    leaves = ball_leaves(vectors)
    length = np.sqrt((queries**2).sum(1))
    bounds = np.empty((len(queries), len(leaves)))
    for j, (_, balls) in enumerate(leaves):
        bounds[:, j] = np.min([queries @ centre + length * radius for centre, radius in balls], axis=0)
    bounds += 1e-6 * (1 + np.abs(bounds))  # rounding must not cut off a tie
    visits = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    rows = np.full((len(queries), k), len(ids))
    kth = floor.astype(float)
    for turn in range(len(leaves)):
        leaf = visits[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= kth)
        if not len(active):
            break
        active = active[np.argsort(leaf[active], kind="stable")]
        for who in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
            members = leaves[leaf[who[0]]][0]
            products = queries[who] @ vectors[members].T
            products[query_ids[who][:, None] == ids[members][None, :]] = -np.inf
            all_scores = np.hstack([scores[who], products])
            all_rows = np.hstack([rows[who], np.broadcast_to(members, products.shape)])
            best = np.lexsort((all_rows, -all_scores), axis=1)[:, :k]
            scores[who], rows[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_rows, best, 1)
            kth[who] = np.maximum(kth[who], scores[who, -1])
    query, rank = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    return pd.DataFrame({"query": query_ids[query], "id": ids[rows[query, rank]], "score": scores[query, rank]})


def _search_pairs(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Search every (size, shard, block) that both sides have; ``floor`` comes with the queries."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        return search(np.stack(left.vector), left.id.to_numpy(), np.stack(right.vector), right.id.to_numpy(), left.floor.to_numpy(), k)

    key = ("size", "shard", "block")
    vectors = vectors.select(*[F.col(c).alias(c) for c in vectors.columns])  # both sides stem from one table
    return queries.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInPandas(run, FOUND)


def _every(column: str, n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(column)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """Rows (query, rank, id, score): each query's ``k`` largest inner products with other rows.

    ``is_query`` selects the queries among the rows.  Equal scores go to the smaller id.  Rows whose
    id or vector is null, or whose vector is empty or has a null or non-finite component, take no
    part, and vectors are compared with those of their own length.  Scores are exact as long as
    products of whole numbers stay below 2**53.  Ids must be unique.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("size"), is_query.alias("is_query"),
    )
    counted = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = max(1, -(-counted["rows"] // SHARD)), max(1, -(-counted["queries"] // BLOCK))
    shard, block = (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int") for salt, n in ((1, shards), (2, blocks)))

    dealt = rows.select("size", "id", "vector", shard.alias("shard"), _every("block", blocks))
    queries = rows.where("is_query").select("size", "id", "vector", block.alias("block"))
    lowest = F.lit(float("-inf"))
    home = queries.withColumns({"shard": F.pmod(F.col("block"), F.lit(shards)), "floor": lowest})
    first = _search_pairs(home, dealt.where(F.col("shard") == F.pmod(F.col("block"), F.lit(shards))), k)
    floors = first.groupBy(F.col("query").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    shared = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", lowest))
    found = _search_pairs(shared.select("*", _every("shard", shards)), dealt, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")

"""Nearest neighbours by counting collisions on single projections.

Every vector is projected on many random lines and each line keeps its vectors
sorted. A query opens a window around its own place on every line and counts in
how many windows each vector lies. Vectors with enough collisions are compared
exactly. Windows then widen by a constant factor (virtual rehashing: the sorted
arrays serve every width) until the k-th distance found is within the radius
the windows stand for. A vector closer than that misses the count with a chance
well under one in a hundred.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import keep, parts_for

LINES = 64
HALF_WIDTH = 1.36
COLLISIONS = 0.68
WIDEN = 1.3


def collision_search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """The k nearest vectors found for each query, its own id left out: query id, vector id, distance."""
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
    places = (vectors @ lines).T
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    least = int(np.ceil(COLLISIONS * LINES))
    found = []
    for query, own in zip(queries, query_ids.tolist(), strict=True):
        centre = query @ lines
        counts = np.zeros(len(vectors), dtype=np.int16)
        middle = np.array([np.searchsorted(p, c) for p, c in zip(places, centre, strict=True)])
        low, high = middle.copy(), middle.copy()
        distances = np.full(len(vectors), np.inf)
        tested = ids == own
        others, need = len(ids) - int(tested.sum()), min(k, len(ids) - int(tested.sum()))
        radius = max(1e-12, 0.1 * float(np.linalg.norm(query)))
        while need:
            for i in range(LINES):
                a = np.searchsorted(places[i], centre[i] - HALF_WIDTH * radius)
                b = np.searchsorted(places[i], centre[i] + HALF_WIDTH * radius, side="right")
                counts[order[i, min(a, low[i]) : low[i]]] += 1
                counts[order[i, high[i] : max(b, high[i])]] += 1
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            new = np.flatnonzero((counts >= least) & ~tested)
            distances[new] = np.sqrt(((vectors[new] - query) ** 2).sum(axis=1))
            tested[new] = True
            known = np.isfinite(distances)
            if known.sum() >= others or known.sum() >= need and np.partition(distances, need - 1)[need - 1] <= radius:
                break
            radius *= WIDEN
        best = np.lexsort((ids, distances))[:need]
        found.extend((own, int(ids[i]), float(distances[i])) for i in best)
    return found


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10, block_rows: int = 16_384, query_rows: int = 1_024) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, vec_id, score (Euclidean distance).

    `vectors` has vec_id and embedding; `is_query` is an SQL condition on them.
    Nearest first, ties to the smaller vec_id. Rows with a null id, and vectors
    that are null, empty, all zero or hold a null or non-finite value take no
    part. Vectors are compared with those of the same length only. Every query
    meets every block of vectors, so each vector is searched. Of repeated rows
    with the same id one counts.
    """
    sound = "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    taken = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.expr(is_query).alias("query"))
    rows = keep(taken.where(sound).dropDuplicates(["vec_id"]))
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, parts = parts_for(total, block_rows), parts_for(asked, query_rows)
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    stored = rows.withColumns({"block": place(blocks), "query": F.lit(False)}).withColumn("part", all_of(parts))
    queries = rows.where("query").withColumn("part", place(parts)).withColumn("block", all_of(blocks))
    both = stored.unionByName(queries).withColumn("size", F.size("embedding"))

    def search(table: pa.Table) -> pa.Table:
        lists = table["embedding"].combine_chunks()
        matrix = lists.flatten().to_numpy().reshape(len(lists), -1)
        ids, query = table["vec_id"].to_numpy(), table["query"].to_numpy()
        found = collision_search(matrix[~query], ids[~query], matrix[query], ids[query], k) if (~query).any() else []
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = both.groupBy("size", "block", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 100 = 0")

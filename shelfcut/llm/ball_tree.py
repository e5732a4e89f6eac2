"""Exact top-k inner products by branch and bound over ball trees.

Vectors are dealt into shards that each fit a task.  A shard's ball tree bounds the
inner product of a query with everything in a ball: with the centre, plus the query's
length times the radius.  Balls are visited by falling bound until none can beat the
k-th score so far.  Each query first searches one shard and takes its k-th score to the
others, which skip whatever cannot reach it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfcut.session import storage_root

SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096
LEAF_ROWS = 256

_RESULT = "query_id long, query_copy int, vec_id long, score long"


class BallTree:
    """Balls around halves of halves of a set of vectors, down to ``LEAF_ROWS`` rows."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        centres, radii, self.spans, self.children = [], [], [], []
        todo = [(0, len(ids), -1)]
        while todo:
            start, stop, parent = todo.pop()
            if parent >= 0:
                self.children[parent].append(len(self.spans))
            rows = vectors[order[start:stop]].astype(np.float64)
            centre = rows.mean(axis=0)
            away = ((rows - centre) ** 2).sum(axis=1)
            centres.append(centre)
            radii.append(np.sqrt(away.max()))
            if stop - start > LEAF_ROWS:
                # Halve along the line from the row farthest from the centre to the row farthest from that.
                far = rows[away.argmax()]
                other = rows[((rows - far) ** 2).sum(axis=1).argmax()]
                middle = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(rows @ (other - far), middle)]
                todo += [(start, start + middle, len(self.spans)), (start + middle, stop, len(self.spans))]
            self.spans.append((start, stop))
            self.children.append([])
        self.ids, self.copies, self.vectors = ids[order], copies[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(
        self, query_id: int, query_copy: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own that score ``least`` or more; ties go to smaller ids."""
        ids, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least:
            _, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            start, stop = self.spans[node]
            found = self.vectors[start:stop] @ query
            own = (self.ids[start:stop] == query_id) & (self.copies[start:stop] == query_copy)
            good = np.flatnonzero((found >= least) & ~own)
            if len(good):
                ids, scores = np.append(ids, self.ids[start:stop][good]), np.append(scores, found[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as rows; as floats where their products stay exact, which is quicker."""
    lists = table.column("vector").combine_chunks()
    rows = np.asarray(lists.flatten(), dtype=np.int64).reshape(table.num_rows, -1)
    return rows.astype(np.float64) if np.abs(rows).max(initial=0) ** 2 * rows.shape[1] < 2**52 else rows


def search_shard(k: int):
    """Function that searches the queries of one table in the vectors of another."""

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)] * 4
        if candidates.num_rows and queries.num_rows:
            tree = BallTree(candidates.column("id").to_numpy(), candidates.column("copy").to_numpy(), _matrix(candidates))
            wanted = _matrix(queries)
            lengths = np.sqrt((wanted.astype(np.float64) ** 2).sum(axis=1))
            bounds = wanted @ tree.centres.T + lengths[:, None] * tree.radii
            bounds += 1e-9 * np.abs(bounds) + 1e-3  # room for rounding
            ids, copies = queries.column("id").to_numpy(), queries.column("copy").to_numpy()
            least = queries.column("least").fill_null(-(2**62)).to_numpy()
            found = [tree.search(*one, k, low) for *one, low in zip(ids, copies, wanted.astype(tree.vectors.dtype), bounds, least)]
            sizes = [len(i) for i, _ in found]
            out = [np.repeat(ids, sizes), np.repeat(copies, sizes), *(np.concatenate(x).astype(np.int64) for x in zip(*found))]
        query_id, query_copy, vec_id, score = out
        return pa.table({"query_id": query_id, "query_copy": query_copy.astype(np.int32), "vec_id": vec_id, "score": score})

    return run


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for vectors that are null or hold null or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Return query_id, rank, vec_id and score of the k largest inner products of each query.

    ``vectors`` has an integer ``id`` and ``vector``, an array of integers.  Rows
    without either take no part.  A query's own row is never its result, ties go to
    smaller ids, and vectors only meet others of their length.  Rows that share an id
    are candidates, and queries with a list of results, each for itself.
    """
    of_one_id = Window.partitionBy("id").orderBy("vector")
    rows = vectors.where("id is not null and vector is not null and size(vector) > 0").select("id", "vector", F.row_number().over(of_one_id).alias("copy"))
    rows = rows.withColumn("is_query", is_query)
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(counts, (SHARD_ROWS, QUERY_BLOCK)))
    rows = rows.withColumn("width", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id", "copy"), F.lit(shards)))
    queries = rows.where("is_query").select("id", "copy", "vector", "width", "shard", F.lit(None).cast("long").alias("least"))

    def search(candidates: DataFrame, wanted: DataFrame, *cell: str) -> DataFrame:
        wanted = wanted.select(*[F.col(c).alias(c) for c in wanted.columns])  # both sides stem from one table
        return candidates.groupBy(*cell).cogroup(wanted.groupBy(*cell)).applyInArrow(search_shard(k), _RESULT)

    at_home = search(rows.select("id", "copy", "vector", "width", "shard"), queries, "width", "shard")
    if shards > 1:
        storage_root(vectors.sparkSession)  # sees to it that checkpoints have a folder
        at_home = at_home.checkpoint()
        reached = at_home.groupBy("query_id", "query_copy").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
        block = F.pmod(F.xxhash64("id", "copy", F.lit(1)), F.lit(blocks)).alias("block")
        others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("shard"))
        abroad = queries.drop("least").join(reached, (F.col("id") == F.col("query_id")) & (F.col("copy") == F.col("query_copy")), "left").select(
            "id", "copy", "vector", "width", "least", block, F.explode(others).alias("shard")
        )
        everywhere = rows.select("id", "copy", "vector", "width", "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
        at_home = at_home.union(search(everywhere, abroad, "width", "shard", "block"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id"))
    return at_home.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The k nearest vectors of every hundredth embedding, by exact inner product of integer vectors."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = embeddings.select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("id") % every == 0, k)

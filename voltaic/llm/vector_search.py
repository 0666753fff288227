"""Exact search for the vectors with the largest inner products.

Branch and bound over columns: vectors are held dimension by dimension, and
partial products accumulate one group of dimensions after the other. After each
group the most and the least that the remaining dimensions can add, by the
length of what is left of either vector, bound every total. Candidates whose
most stays below the k-th best least are dropped, and the survivors move
together before the next group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from voltaic.sources.tables import read_table

NEIGHBOURS = 10
SCALE = 1024
BLOCK_ROWS = 16384
QUERY_ROWS = 4096
# Queries whose first partial products are held at a time.
SLICE = 256
GROUP = 16
PAIRS = "query_id long, vec_id long, score long"


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Top ``k`` of one block for each query, as (query_id, vec_id, score) arrays."""
    columns = np.asfortranarray(vectors, np.float64)
    wanted = queries.astype(np.float64)
    steps = range(0, vectors.shape[1], GROUP)
    # Lengths of what is left from each group on.
    rest = [np.sqrt((columns[:, s:] ** 2).sum(axis=1)) for s in steps] + [np.zeros(len(ids))]
    query_rest = [np.sqrt((wanted[:, s:] ** 2).sum(axis=1)) for s in steps] + [np.zeros(len(queries))]
    found = []
    for q, query in enumerate(wanted):
        if q % SLICE == 0:
            first = wanted[q: q + SLICE, :GROUP] @ columns[:, :GROUP].T
        alive, total = slice(None), np.where(ids == query_ids[q], -np.inf, first[q % SLICE])
        for n, start in enumerate(steps):
            if n:
                total = total + columns[alive, start: start + GROUP] @ query[start: start + GROUP]
            # The margin covers rounding in the lengths.
            spread = (query_rest[n + 1][q] * rest[n + 1] + 1 + 1e-9 * query_rest[0][q] * rest[0])[alive]
            least = np.partition(total - spread, -k)[-k] if len(total) > k else -np.inf
            keep = np.flatnonzero((total + spread >= least) & (total > -np.inf))
            # Moving survivors together costs more than it saves while most survive.
            if 4 * len(keep) < len(total) or start == steps[-1]:
                alive, total = np.arange(len(ids))[alive][keep], total[keep]
        score = vectors[alive] @ queries[q]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[alive][best], score[best]))
    return [np.concatenate(x) for x in zip(*found)]


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), vectors.reshape(len(rows), -1)


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = _search(*_matrix(block), *_matrix(queries), k) if len(block) and len(queries) else [[]] * 3
    return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])


def _dealt(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """Vectors dealt by a hash into ``blocks`` blocks, numbered in the column ``name``."""
    return vectors.select(F.size("vector").alias("size"), "vec_id", "vector",
                          F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias(name))


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Components count as floor(1024 x). Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without a key;
    vectors of different length are never compared. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller key.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    every = usable.select(F.col(key).cast("long").alias("vec_id"), scaled.alias("vector"))
    asked = usable.where(is_query).select(F.col(key).cast("long").alias("vec_id"), scaled.alias("vector"))
    n_blocks, n_queries = (-(-n // rows) or 1 for n, rows in zip(
        usable.agg(F.count("*"), F.count_if(is_query)).first(), (BLOCK_ROWS, QUERY_ROWS)))
    # Each block of vectors meets each block of queries once. The copies are shuffled
    # row by row: joined as whole blocks, queries that look small would be broadcast
    # with a copy for every block of vectors.
    meet = ("size", "block", "query")
    found = (_dealt(every, n_blocks, "block").withColumn("query", _each(n_queries)).groupBy(*meet)
             .cogroup(_dealt(asked, n_queries, "query").withColumn("block", _each(n_blocks)).groupBy(*meet))
             .applyInArrow(lambda block, queries: _search_block(block, queries, k), PAIRS))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every hundredth embedding among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

"""Exact search for the vectors with the highest inner products.

Queries are held as postings: for each dimension, the queries that have a weight
there. A block of candidate vectors is scored one dimension at a time, each
posting adding its weighted column to a dense array of scores. Every task keeps
the best candidates per query over its rows, and these short lists are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

#: Queries answered in one pass over the candidates, and candidates scored at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 512
SCALE, TOP, QUERY_STEP = 1024, 10, 100
LIMITS = np.iinfo(np.int64)


def whole_components(vector: str, scale: int = SCALE) -> Column:
    """Each component as floor(scale * x); null for a vector that is null or has null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros and longer ones cut at ``width``."""
    edges = lists.offsets.to_numpy()
    lengths = np.diff(edges)
    out = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.values.to_numpy()[edges[0] : edges[-1]]
    if width is None:
        return out
    return np.pad(out[:, :width], ((0, 0), (0, max(0, width - out.shape[1]))))


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


Batches = Iterator[pa.RecordBatch]


def _searcher(query_ids: np.ndarray, queries: np.ndarray, top: int) -> Callable[[Batches], Batches]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = [(t, np.flatnonzero(column)) for t, column in enumerate(queries.T)]
        postings = [(t, rows, queries[rows, t, None]) for t, rows in holders if len(rows)]
        largest = _largest(queries) * queries.shape[1]
        best = [np.empty(0, np.int64)] * 3  # query row, candidate id, score
        floor = np.full(len(queries), LIMITS.min)
        for batch in batches:
            for first in range(0, len(batch), CANDIDATE_BLOCK):
                part = batch.slice(first, CANDIDATE_BLOCK)
                ids, columns = part.column(0).to_numpy(), _matrix(part.column(1), queries.shape[1]).T
                # Sums that could leave 64 bits are made with Python's integers and end at the limits.
                wide = largest * _largest(columns) > LIMITS.max
                scores = np.zeros((len(queries), len(ids)), object if wide else np.int64)
                for t, rows, weights in postings:
                    if len(rows) == len(queries):
                        scores += weights.astype(scores.dtype) * columns[t]
                    else:
                        scores[rows] += weights.astype(scores.dtype) * columns[t]
                scores = np.clip(scores, LIMITS.min, LIMITS.max).astype(np.int64) if wide else scores
                row, column = np.nonzero((scores >= floor[:, None]) & (ids != query_ids[:, None]))
                best = [np.concatenate(x) for x in zip(best, (row, ids[column], scores[row, column]))]
                # ~score orders like -score but also holds for the smallest number.
                order = np.lexsort((best[1], ~best[2], best[0]))
                row = best[0][order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = [x[order[place < top]] for x in best]
                last = place[place < top] == top - 1
                floor[best[0][last]] = best[2][last]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"]
        )

    return search


def highest_products(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``top`` best candidates.

    Both tables have ``vec_id`` and ``vector`` (whole numbers; null vectors take no part, missing
    trailing components count as zero). A candidate with the query's own id is left out; ties go to
    the smaller id; scores beyond 64 bits end at the limits. A query id that occurs more than once is
    answered for its smallest vector; repeated candidates each count. The queries are taken in blocks
    of bounded size, each of which is sent to all candidates.
    """
    asked = queries.dropna(subset=["vec_id", "vector"]).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // (QUERY_BLOCK // 2)))
    rows = candidates.dropna(subset=["vec_id", "vector"]).select("vec_id", "vector")
    parts = []
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = mine.column("vec_id").to_numpy()
        vectors = mine.column("vector").combine_chunks() if len(ids) else pa.array([], pa.list_(pa.int64()))
        vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
        parts.append(rows.mapInArrow(_searcher(ids, _matrix(vectors), top), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth stored vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_components("embedding").alias("vector"))
    return highest_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)

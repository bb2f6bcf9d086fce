"""Nearest neighbours by a permutation index.

Every vector is represented by the order in which it sees a fixed set of pivot
vectors: similar vectors see similar orders. A block of vectors is posted in
inverted files, one per pivot, that list who counts the pivot among its nearest
and at which place. A query reads the files of its own nearest pivots, which gives
the footrule distance (sum of differences in place) to all vectors of the block. The
closest share by footrule is reranked by inner product on the vectors themselves.

The search is approximate: a neighbour is missed if its order of pivots looks unlike
the query's. The scores of what is found are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import binary_matrix, prepare, stored

#: Pivots, drawn from the vectors by hash; the only vectors that are sent to every task.
PIVOTS = 512
#: Nearest pivots in whose inverted files a vector is posted and which a query reads.
POSTED = 64
#: Share of a block that is reranked, and the least number of vectors.
RERANKED, LEAST_RERANKED = 0.15, 400
#: Queries that one task answers against one block.
QUERY_GROUP = 50_000

_CLASSES = "vector binary, ids array<long>, asked boolean"
_FOUND = "query string, vec_id long, score double"


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each query row by inner product.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``: nearest first, ties to the smaller
    ``vec_id``, fewer than ``k`` rows if there are fewer others. Rows without id or
    vector, with missing or non-finite components, with zeros only, or with a
    length other than the commonest one take no part. Repeated rows count once.
    Equal vectors are searched once, whatever their number.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & usable)
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == length[0])

    # equal vectors become one, with the ids that can be among the first k: the k + 1 smallest
    kept = k + 1
    packed = rows.mapInArrow(lambda batches: map(lambda b: _distinct(b, kept), batches), _CLASSES)
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, kept)
    classes = stored(packed.groupBy("vector").agg(ids.alias("ids"), F.max("asked").alias("asked")))

    count, longest = classes.mapInArrow(_norms, "n long, norm double").agg(F.sum("n"), F.max("norm")).first()
    drawn = classes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = np.stack([np.frombuffer(r[0], dtype=np.float64) for r in drawn])
    pivots = _on_sphere(pivots, longest)

    # block size and number of blocks both grow with the root of the number of vectors
    blocks = max(1, math.ceil(math.sqrt(count) / 16))
    groups = max(1, math.ceil(count / QUERY_GROUP))
    place = F.xxhash64(F.lit("block"), "vector")
    data = classes.select("vector", "ids", F.pmod(place, F.lit(blocks)).alias("block"), _each(groups).alias("part"))
    asked = classes.where("asked").select(F.md5("vector").alias("query"), "vector", _each(blocks).alias("block"),
                                          F.pmod(place, F.lit(groups)).alias("part"))

    def search(there: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_block(there, queries, pivots, longest, kept)

    found = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, _FOUND)
    # at most k + 1 rows from each block
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    best = stored(found.groupBy("query").agg(F.slice(best, 1, kept).alias("best")))

    packed_ids = rows.where("asked").select("vec_id", "embedding").mapInArrow(_keys, "query_id long, vector binary")
    asking = packed_ids.distinct().select("query_id", F.md5("vector").alias("query"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = asking.join(best, "query").select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score"))


def _each(count: int) -> Column:
    """One row for each of the numbers below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _packed(column: pa.Array) -> list[bytes]:
    """Each vector of equally long ones as bytes; minus zero counts as zero."""
    matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) + 0.0
    return [row.tobytes() for row in matrix]


def _distinct(batch: pa.RecordBatch, kept: int) -> pa.RecordBatch:
    """One row per distinct vector of a batch, with its smallest ids."""
    groups: dict[bytes, list] = {}
    for vector, vec_id, asked in zip(_packed(batch.column("embedding")), batch.column("vec_id").to_pylist(), batch.column("asked").to_pylist()):
        group = groups.setdefault(vector, [set(), False])
        group[0].add(vec_id)
        group[1] |= asked
    return pa.record_batch({"vector": pa.array(list(groups), pa.binary()), "ids": pa.array([sorted(g[0])[:kept] for g in groups.values()], pa.list_(pa.int64())),
                            "asked": pa.array([g[1] for g in groups.values()], pa.bool_())})


def _keys(batches):
    for batch in batches:
        yield pa.record_batch({"query_id": batch.column("vec_id"), "vector": pa.array(_packed(batch.column("embedding")), pa.binary())})


def _norms(batches):
    for batch in batches:
        if batch.num_rows:
            norms = np.linalg.norm(binary_matrix(pa.chunked_array([batch.column("vector")]), np.float64), axis=1)
            yield pa.record_batch({"n": pa.array([len(norms)], pa.int64()), "norm": pa.array([norms.max()], pa.float64())})


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Scale by the longest vector and add a component that makes all lengths 1.

    Among vectors of one length, the nearest ones are those with the largest inner product.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled ** 2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots in whose files a vector is posted, nearest first; ties by pivot number."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :POSTED]


class InvertedFiles:
    """For each pivot, the vectors that count it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.places = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows, self.at = by_pivot // self.places, by_pivot % self.places
        self.begin = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """How far the footrule distance to each vector lies below that of one without a common pivot, halved.

        A pivot missing in an order counts as standing behind its end, so a common pivot
        at places a and b saves as much as lies between the later of them and the end.
        """
        begin = self.begin[order]
        lengths = self.begin[order + 1] - begin
        read = np.arange(lengths.sum()) + np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
        saved = self.places - np.maximum(self.at[read], np.repeat(np.arange(len(order)), lengths))
        return np.bincount(self.rows[read], saved, self.size)


def _search_block(there: pa.Table, queries: pa.Table, pivots: np.ndarray, longest: float, kept: int) -> pa.Table:
    """The ``kept`` best ids of a block for each query."""
    schema = pa.schema([("query", pa.string()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not there.num_rows or not queries.num_rows:
        return schema.empty_table()
    vectors = binary_matrix(there["vector"], np.float64)
    asked = binary_matrix(queries["vector"], np.float64)
    ids = there["ids"].combine_chunks()
    first, members = ids.offsets.to_numpy(), ids.values.to_numpy()
    files = InvertedFiles(_nearest_pivots(_on_sphere(vectors, longest), pivots), len(pivots))
    reranked = max(LEAST_RERANKED, math.ceil(RERANKED * len(vectors)))
    names, found_ids, scores = [], [], []
    for at in range(0, len(asked), 1024):
        some = asked[at:at + 1024]
        directions = np.column_stack([some / np.linalg.norm(some, axis=1)[:, None], np.zeros(len(some))])
        for i, order in enumerate(_nearest_pivots(directions, pivots)):
            if reranked < len(vectors):
                near = np.argpartition(-files.closeness(order), reranked)[:reranked]
            else:
                near = np.arange(len(vectors))
            rough = vectors[near] @ some[i]
            if len(near) > kept:
                # rounding may differ between equal products, so near ties are kept for the exact sum
                limit = np.partition(rough, len(rough) - kept)[len(rough) - kept]
                near = near[rough >= limit - 1e-9 * max(1.0, abs(limit))]
            exact = np.zeros(len(near))
            for mine, its in zip(some[i], vectors[near].T):
                exact += mine * its
            counts = first[near + 1] - first[near]
            each = np.repeat(exact, counts)
            who = members[np.arange(counts.sum()) + np.repeat(first[near] - (np.cumsum(counts) - counts), counts)]
            best = np.lexsort((who, -each))[:kept]
            names.append(np.full(len(best), at + i))
            found_ids.append(who[best])
            scores.append(each[best])
    return pa.table({"query": queries["query"].combine_chunks().take(pa.array(np.concatenate(names))),
                     "vec_id": np.concatenate(found_ids), "score": np.concatenate(scores)}, schema=schema)

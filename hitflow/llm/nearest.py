"""Nearest vectors by inner product, with multiprobe p-stable hashing.

A table projects the vectors on random directions and cuts each direction into cells; the cells of a
vector name its bucket. For a query, the buckets are visited in the order in which they are likely
to hold near vectors: by the distance from the query's projections to the cells. The
vectors found in any table are then ranked by their exact inner product.

Vectors are dealt into blocks of bounded size, and every block of queries meets every block of vectors in a
task of its own. So a bucket with a third of all vectors is spread over all blocks, and the memory
of a task does not grow with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

TABLES = 2
DIRECTIONS = 24
PARTS = 6
WIDTH = 2.0
#: A query visits LEAST buckets of each table and this share of them. Vectors without clusters need
#: that many for nine tenths of the nearest to be found.
SHARE = 0.4
LEAST = 100
BLOCK = 20_000
QUERY_BLOCK = 1_000
#: Queries of a task that are compared with its vectors at once.
TOGETHER = 16


class HashTable:
    """Buckets of points under one p-stable hash function."""

    def __init__(self, points: np.ndarray, seed: int):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(points.shape[1], DIRECTIONS))
        self.shift = random.uniform(0, WIDTH, DIRECTIONS)
        cells = np.floor(self.project(points) / WIDTH).astype(np.float32)
        cells, bucket = np.unique(cells, axis=0, return_inverse=True)
        self.buckets, self.bucket = len(cells), bucket.ravel()
        self.parts = [distinct_cells(part) for part in np.split(cells, PARTS, axis=1)]

    def project(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions + self.shift).astype(np.float32)

    def visit(self, projected: np.ndarray) -> np.ndarray:
        """Which points (rows) are in the buckets that are likeliest to hold near ones of each query (columns)."""
        distance = np.zeros((self.buckets, len(projected)), np.float32)
        for (cells, number), near in zip(self.parts, np.split(projected, PARTS, axis=1), strict=True):
            low = cells[:, None] * WIDTH - near
            outside = np.maximum(np.maximum(low, -WIDTH - low), 0)
            distance += np.einsum("cqj,cqj->cq", outside, outside)[number]
        last = min(self.buckets - 1, LEAST + int(SHARE * self.buckets))
        farthest = np.partition(np.ascontiguousarray(distance.T), last)[:, last]
        return (distance <= farthest)[self.bucket]


def distinct_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``cells``, and for each row the number of the one that equals it.

    Many buckets share their cells in a few directions, so their distances are worked out once.
    """
    steps = (cells - cells.min(axis=0)).astype(np.int64)
    codes = np.ravel_multi_index(steps.T, steps.max(axis=0) + 1)
    _, first, number = np.unique(codes, return_index=True, return_inverse=True)
    return cells[first], number


def hash_tables(vectors: np.ndarray) -> list[HashTable]:
    # One more coordinate gives all vectors the same length; then the least distance to a query
    # of any length is the largest inner product.
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max()
    points = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - lengths**2, 0))])
    points /= longest
    return [HashTable(points, seed) for seed in range(TABLES)]


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: int
) -> list[tuple[int, int, float]]:
    """(query, vector, inner product) of the nearest vectors found for each query."""
    tables = hash_tables(vectors)
    scaled = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    scaled = np.column_stack([scaled, np.zeros(len(queries))])
    found = []
    for start in range(0, len(queries), TOGETHER):
        some = slice(start, start + TOGETHER)
        visited = np.logical_or.reduce([table.visit(table.project(scaled[some])) for table in tables])
        visited &= ids[:, None] != query_ids[some]
        # Vectors that any of these queries visits are scored in one product.
        union = np.flatnonzero(visited.any(axis=1))
        products = queries[some] @ vectors[union].T
        for query_id, query, mask, scores in zip(
            query_ids[some], queries[some], visited[union].T.copy(), products, strict=True
        ):
            candidates, scores = union[mask], scores[mask]
            if len(scores) > most:
                # Equal vectors may differ in the last digits of a large product, so the nearest are scored again.
                slack = 1e-9 * np.abs(scores).max()
                candidates = candidates[scores >= np.partition(scores, -most)[-most] - slack]
            scores = (vectors[candidates] * query).sum(axis=1)
            order = np.lexsort((ids[candidates], -scores))[:most]
            found += [(int(query_id), int(ids[candidates[k]]), float(scores[k])) for k in order]
    return found


def _search(most: int):
    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        return flat.reshape(len(table), -1).astype(np.float64, copy=False)

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            ids = (table.column("vec_id").to_numpy() for table in (queries, vectors))
            query_ids, vector_ids = ids
            found = nearest_in_block(query_ids, matrix(queries), vector_ids, matrix(vectors), most)
        columns = zip(*found, strict=True) if found else ((), (), ())
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
            ["query_id", "vec_id", "score"],
        )

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 20) -> DataFrame:
    """The ``most`` nearest other vectors found for each query: query_id, rank, vec_id, score.

    vectors: vec_id (unique) and embedding, an array of numbers; is_query: which of its rows are queries. score
    is the inner product in double precision; ties go to the smaller vec_id. Vectors that are null,
    zero, or hold a null or non-finite number take no part; vectors of different lengths
    never meet. A query with fewer others gets all of them.
    """
    # Single precision is shuffled as it is; the search computes in double precision.
    single = isinstance(vectors.select("embedding").schema[0].dataType.elementType, FloatType)
    vector = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", vector.alias("vector"), is_query.alias("query")).where(
        "vec_id is not null"
    ).where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = sizes["all"] // BLOCK + 1, sizes.queries // QUERY_BLOCK + 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.size("vector").alias("size"),
            F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    pair = ["size", "block", "query_block"]
    found = (
        dealt(rows.where("query"), "query_block", query_blocks, "block", blocks)
        .groupBy(pair)
        .cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(pair))
        .applyInArrow(_search(most), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")

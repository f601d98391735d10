"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length and cut into buckets. A query's k-th best score among
the longest vectors is a bound that its results must reach. In a bucket this means a
least cosine: above 1, the bucket is skipped; if high, vectors whose coordinate at
the query's largest place can't give that cosine are left out; otherwise those too
short for the bound. What remains is multiplied exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.texts import read
from retailyard.operators.ranking import top_per_group
from retailyard.workspace import ensure_checkpoint_dir

BUCKET_ROWS = 2_048
COORDINATES_FROM = 0.5
PACKED = "ids binary, matrix binary, width int, longest double, bound binary, least double"


def _matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with the same width, and as floats, which are fast, if their products stay exact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    return (a.astype(np.float64), b.astype(np.float64)) if largest < 2**53 else (a, b)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows."""
    a, b = _alike(a, b)
    return (a @ b.T).astype(np.int64)


def _norms(m: np.ndarray) -> np.ndarray:
    return np.sqrt((m.astype(np.float64) ** 2).sum(axis=1))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _pack(vectors: DataFrame, k: int, sample: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """One row for at most BUCKET_ROWS vectors of similar length, longest first.

    With ``sample`` (ids and matrix), each vector also gets its bound: its k-th best
    score there, and ``least`` is the least length another vector needs to reach one.
    """
    tasks = max(1, -(-vectors.count() // BUCKET_ROWS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BUCKET_ROWS):
                part = batch.iloc[at : at + BUCKET_ROWS]
                ids = part["vec_id"].to_numpy(np.int64)
                matrix = _matrix(list(part["vector"]), max(map(len, part["vector"])))
                norms = _norms(matrix)
                bound = np.full(len(ids), -np.inf)
                if sample is not None and len(sample[0]) > k:
                    scores = _products(matrix, sample[1]).astype(np.float64)
                    scores[ids[:, None] == sample[0]] = -np.inf
                    bound = np.partition(scores, -k, axis=1)[:, -k]
                needed = np.where(bound > 0, bound / np.maximum(norms, 1e-9), 0)
                yield pd.DataFrame([{
                    "ids": ids.tobytes(), "matrix": matrix.tobytes(), "width": matrix.shape[1],
                    "longest": float(norms.max()), "bound": bound.tobytes(), "least": float(needed.min()),
                }])

    ordered = vectors.repartitionByRange(tasks, F.desc("norm"), F.xxhash64("vec_id")).sortWithinPartitions(F.desc("norm"))
    # Blocks are paired with each other, so their number must follow the rows, not the shuffle partitions.
    return ordered.select("vec_id", "vector").coalesce(tasks).mapInPandas(pack, PACKED).checkpoint()


def _compare(k: int, pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The k best of each bucket for each query of the block it is paired with."""
    for batch in pairs:
        for row in batch.itertuples(index=False):
            query_ids, ids = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.ids, np.int64)
            queries = np.frombuffer(row.q_matrix, np.int64).reshape(len(query_ids), row.q_width)
            matrix = np.frombuffer(row.matrix, np.int64).reshape(len(ids), row.width)
            bounds, lengths, norms = np.frombuffer(row.q_bound), _norms(queries), _norms(matrix)
            units = matrix / np.maximum(norms, 1e-9)[:, None]
            cosines = np.where(bounds > 0, bounds / np.maximum(lengths * norms.max(), 1e-9), 0)
            exact_queries, exact_rows = _alike(queries, matrix)
            out = []
            for q in np.flatnonzero(cosines <= 1 + 1e-9):
                t = min(1.0, cosines[q])
                keep = ids != query_ids[q]
                if t >= COORDINATES_FROM and row.width == row.q_width:
                    place = int(np.argmax(np.abs(queries[q])))
                    share = queries[q, place] / lengths[q]
                    spread = np.sqrt(max(0.0, (1 - t * t) * (1 - share * share)))
                    # Of vectors within the angle, the coordinate lies this close to the query's.
                    low = t * share - spread if share > -t else -1.0
                    high = t * share + spread if share < t else 1.0
                    keep &= (units[:, place] >= low - 1e-9) & (units[:, place] <= high + 1e-9)
                elif bounds[q] > 0:
                    keep &= norms * lengths[q] >= bounds[q] * (1 - 1e-9)
                rest = np.flatnonzero(keep)
                if len(rest):
                    scores = (exact_rows[rest] @ exact_queries[q]).astype(np.int64)
                    best = _best(scores, ids[rest], k)
                    out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[rest][best], "score": scores[best]}))
            if out:
                yield pd.concat(out)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with other rows.

    ``vectors`` has vec_id and vector, an array of whole numbers; ``is_query`` marks
    the queries among them. Equal scores go to the smaller vec_id. Rows with a null id
    or vector take no part; of rows with the same id, the one with the smallest vector does.
    A shorter vector counts as filled up with zeros. Every
    block of queries meets every bucket long enough for one of them; buckets have a
    bounded number of rows, so equal vectors or lengths don't pile up in one task.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = (
        vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("is_query"))
        .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .select("vec_id", "vector", F.sqrt(squares).alias("norm"), "is_query")
    )
    longest = usable.orderBy(F.desc("norm"), "vec_id").limit(BUCKET_ROWS).select("vec_id", "vector").collect()
    sample = None
    if longest:
        sample = np.array([r.vec_id for r in longest]), _matrix([r.vector for r in longest], max(len(r.vector) for r in longest))
    buckets = _pack(usable, k)
    queries = _pack(usable.where("is_query"), k, sample).select(
        *(F.col(c).alias(f"q_{c}") for c in ("ids", "matrix", "width", "bound", "least"))
    )
    # Pairs of blocks, not of rows: a block of queries with every bucket that can matter to it.
    pairs = buckets.join(queries, F.col("longest") * (1 + 1e-9) >= F.col("q_least"))
    found = pairs.mapInPandas(lambda rows: _compare(k, rows), "query_id long, vec_id long, score long")
    return top_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding, in steps of 1/256."""
    rows = read(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_products(rows.select("vec_id", F.when(finite, steps).alias("vector")), F.col("vec_id") % 50 == 0)

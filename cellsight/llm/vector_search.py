"""Nearest neighbours from randomly rotated one-bit codes, reranked on the original vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of candidates and of queries that one task compares.
CANDIDATE_BLOCK, QUERY_BLOCK = 32_768, 1_024
#: Vectors averaged for the centre that codes are taken around.
CENTRE_SAMPLE = 10_000


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for a seed everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated vector, its distance to the centre, and the inner
    product of its direction with its code, which corrects estimates made from the bits."""
    moved = (vectors - centre) @ turn
    length = np.sqrt((moved * moved).sum(axis=1))
    close = np.abs(moved).sum(axis=1) / (np.sqrt(moved.shape[1]) * np.where(length > 0, length, 1))
    return np.packbits(moved > 0, axis=1), length, np.where(length > 0, close, 1.0)


def distance_bounds(codes: np.ndarray, length: np.ndarray, close: np.ndarray, query: np.ndarray, centre: np.ndarray,
                    turn: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances from ``query`` to the coded vectors.

    The bits' inner product with the query's direction, divided by ``close``,
    estimates that of the vector itself; its error is below
    ``width * sqrt((1 - close^2) / (close^2 * (size - 1)))`` with a probability
    that nears 1 exponentially in ``width``.
    """
    size = len(centre)
    moved = (query - centre) @ turn
    far = np.sqrt(moved @ moved)
    unit = moved / far if far > 0 else moved
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32)
    inner = (2 * (signs @ unit.astype(np.float32)) - unit.sum()) / (np.sqrt(size) * close)
    error = width * np.sqrt(np.maximum(0, 1 - close**2) / (close**2 * max(1, size - 1))) + 1e-5
    middle = length**2 + far**2
    return middle - 2 * length * far * np.minimum(1, inner + error), middle - 2 * length * far * np.maximum(-1, inner - error)


def _nearest(candidates: pd.DataFrame, queries: pd.DataFrame, centre: np.ndarray, turn: np.ndarray, k: int,
             width: float) -> pd.DataFrame:
    ids = candidates["id"].to_numpy()
    vectors = np.array(candidates["vector"].tolist(), np.float64)
    length, close = candidates["length"].to_numpy(), candidates["close"].to_numpy()
    codes = np.frombuffer(b"".join(candidates["code"]), np.uint8).reshape(len(ids), -1)
    found = []
    for query_id, query in zip(queries["query_id"], queries["query"], strict=True):
        query = np.array(query, np.float64)
        least, most = distance_bounds(codes, length, close, query, centre, turn, width)
        other = ids != query_id
        if other.sum() > k:
            other &= least <= np.partition(most[other], k - 1)[k - 1]
        at = np.flatnonzero(other)
        exact = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
        for best in np.lexsort((ids[at], exact))[:k]:
            found.append((query_id, ids[at[best]], exact[best], len(at)))
    return pd.DataFrame(found, columns=["query_id", "id", "score", "reranked"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 10, width: float = 1.9, seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, by Euclidean distance.

    Every vector is indexed by one bit per rotated dimension and two
    correction scalars. From these a query gets bounds of its distance to each
    vector; those that may be among the nearest are reranked exactly. Queries
    meet candidates in blocks, so no task holds more than a block of either.

    Returns ``query_id``, ``rank`` from 1, ``id``, ``score`` (the distance in
    double precision) and ``reranked``, the vectors that its block compared
    exactly. Ties go to the smaller id; a vector is no neighbour of its own
    id. Vectors that are null, zero, or hold null or non-finite parts take no
    part; vectors of other lengths are not compared; repeated rows count once;
    an empty side gives no rows.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col).cast("array<double>")

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).alias("id"), value.alias("vector"), F.size(vector_col).alias("size"))
        fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & fit
                         & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id", "vector"])

    base, asked = usable(vectors), usable(queries)
    sizes = [row["size"] for row in base.select("size").distinct().limit(1000).collect()]
    # The centre only makes codes finer; any vector is right, so a bounded sample is enough.
    sample = base.limit(CENTRE_SAMPLE).select("size", F.posexplode("vector").alias("at", "x"))
    means = {(row["size"], row["at"]): row["x"] for row in sample.groupBy("size", "at").agg(F.avg("x").alias("x")).collect()}
    centres = {size: np.array([means.get((size, at), 0.0) for at in range(size)]) for size in sizes}
    turns = {size: rotation(size, seed) for size in sizes}
    shared = spark.sparkContext.broadcast((centres, turns))

    def coded(batches):
        centres, turns = shared.value
        for batch in batches:
            for size, part in batch.groupby("size"):
                codes, length, close = encode(np.array(part["vector"].tolist(), np.float64), centres[size], turns[size])
                yield part.assign(code=[code.tobytes() for code in codes], length=length, close=close)

    id_type = vectors.schema[id_col].dataType.simpleString()
    index = base.mapInPandas(coded, f"id {id_type}, vector array<double>, size int, code binary, length double, close double")
    blocks = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    rounds = -(-queries.count() // QUERY_BLOCK) or 1
    def part(col: str, n: int) -> Column:
        return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")

    index = index.withColumn("block", part("id", blocks)).withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    asked = (asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), "size")
             .withColumn("round", part("query_id", rounds))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def compared(key, candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        centres, turns = shared.value
        if candidates.empty or queries.empty:
            return pd.DataFrame(columns=["query_id", "id", "score", "reranked"])
        return _nearest(candidates, queries, centres[key[0]], turns[key[0]], k, width)

    keys = ["size", "block", "round"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        compared, f"query_id {id_type}, id {id_type}, score double, reranked long")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score", "reranked"))

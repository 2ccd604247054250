"""Exact top-k search by inner product over integer vectors.

Vectors are range-partitioned by descending length into blocks, and queries meet them block by
block. Within a block, vectors are processed from the longest on: once a query's k-th best score is
above |query| * |vector|, nothing shorter can enter. Before that, a few coordinates of an SVD-rotated
copy give a partial sum; by Cauchy-Schwarz the rest adds at most the product of the residual
lengths, and only pairs whose bound reaches the k-th best score are multiplied out, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers, new_run_dir

# Vectors that the rotation is fitted on. It steers pruning only, never results.
ROTATION_SAMPLE = 4096
# Rotated coordinates in a partial sum, and vectors that are bounded together.
LEADING, STEP = 16, 1024
# Vectors in a candidate block and in a query block.
BLOCK, QUERY_BLOCK = 4096, 1024


def floor_scaled(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def usable(vector: str) -> Column:
    """Whether a vector is there, with finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def _matrix(rows: list | pa.Array, width: int) -> np.ndarray:
    """Integer rows as a matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _packed(size: int, width: int):
    """Rows (block, row, id, vector) to (block, rows, ids, vectors) of up to ``size`` vectors, longest first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                vectors = _matrix(part["vector"].to_pylist(), width)
                columns = [part["block"][:1], *([x.tobytes()] for x in (part["row"].to_numpy(), part["id"].to_numpy(), vectors))]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns], ["block", "rows", "ids", "vectors"])

    return pack


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact a @ b.T: by floating point where every sum stays below 2**53, else in integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**53 else a @ b.T


def best_of_block(queries: tuple, vectors: tuple, floor: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best in a block; (scores, ids) hold least values where there are fewer.

    ``queries`` and ``vectors`` are (rows, ids, matrix); ``floor`` is a score that k others are known to reach.
    """
    (q_rows, _, q), (v_rows, v_ids, v) = queries, vectors
    none = np.iinfo(np.int64).min
    scores, ids = np.full((len(q), k), none), np.full((len(q), k), np.iinfo(np.int64).max)
    turned_q, turned_v = q @ rotation, v @ rotation
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    q_all, v_all = length(turned_q), length(turned_v)
    q_rest, v_rest = length(turned_q[:, LEADING:]), length(turned_v[:, LEADING:])
    for at in range(0, len(v), STEP):
        to = slice(at, at + STEP)
        least = np.maximum(scores[:, -1], floor)
        slack = 1e-6 * (1 + q_all * v_all[at])
        live = np.flatnonzero(q_all * v_all[at] + slack >= least)
        if not len(live):
            break  # shorter vectors can't do better
        bound = turned_q[live, :LEADING] @ turned_v[to, :LEADING].T + np.outer(q_rest[live], v_rest[to])
        near = np.flatnonzero((bound + slack[live, None] >= least[live, None]).any(axis=0)) + at
        found = _product(q[live], v[near])
        found[q_rows[live][:, None] == v_rows[near][None, :]] = none
        all_scores = np.hstack([scores[live], found])
        all_ids = np.hstack([ids[live], np.where(found == none, np.iinfo(np.int64).max, v_ids[near][None, :])])
        # ~score falls as the score rises, and has no overflow at the least value
        order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
        scores[live], ids[live] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    return scores, ids


def _searched(width: int, rotation: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                sides = []
                for side in ("q_", "v_"):
                    rows, ids, vectors = (np.frombuffer(pair[side + x], np.int64) for x in ("rows", "ids", "vectors"))
                    sides.append((rows, ids, vectors.reshape(-1, width)))
                scores, ids = best_of_block(*sides, np.frombuffer(pair["floors"], np.int64), rotation, k)
                there = ids != np.iinfo(np.int64).max
                n = there.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(sides[0][0], n)), pa.array(np.repeat(sides[0][1], n)), pa.array(ids[there]), pa.array(scores[there])],
                    ["query_row", "query_id", "vec_id", "score"],
                )

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k other rows with the highest products, for each query row.

    ``vectors`` has vec_id and embedding; components count as floor(scale * x). Rows whose vector is
    null or holds a null or non-finite component take no part, nor do rows without vec_id, which no
    result could name. Ties go to the smaller vec_id. A shorter vector counts as ending in zeros.
    Repeated rows are rows of their own: each is the other's candidate.
    """
    spark = vectors.sparkSession
    ensure_on_workers(spark)
    path = new_run_dir(spark, "inner-products")
    whole = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("id"), floor_scaled("embedding", scale).alias("vector"), is_query.alias("asks")
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    whole.withColumn("length", F.sqrt(squares)).write.parquet(f"{path}/vectors")
    whole = spark.read.parquet(f"{path}/vectors")
    count, width = whole.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "query_id bigint, rank int, vec_id bigint, score bigint"
    if not count or not width:
        return spark.createDataFrame([], result)

    sample = _matrix([r.vector for r in whole.select("vector").limit(ROTATION_SAMPLE).collect()], width).astype(float)
    rotation = np.linalg.svd(sample.T @ sample)[0]

    blocks = whole.repartitionByRange(-(-count // BLOCK), F.desc("length"), "id", "row").withColumn("block", F.spark_partition_id().cast("bigint"))
    packed = "block bigint, rows binary, ids binary, vectors binary"
    blocks = blocks.sortWithinPartitions(F.desc("length"), "id", "row").select("block", "row", "id", "vector")
    blocks.mapInArrow(_packed(BLOCK, width), packed).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks").select("block", *(F.col(c).alias(f"v_{c}") for c in ("rows", "ids", "vectors")))
    last = blocks.agg(F.max("block")).first()[0]

    asked = whole.where("asks").select(F.lit(0).cast("bigint").alias("block"), "row", "id", "vector")
    asked = asked.mapInArrow(_packed(QUERY_BLOCK, width), packed).select(*(F.col(c).alias(f"q_{c}") for c in ("rows", "ids", "vectors")))
    found = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
    search = _searched(width, rotation, k)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")

    def against(first: int, to: int, queries: DataFrame) -> DataFrame:
        """Each query block beside each of the candidate blocks first .. to."""
        spread = queries.withColumn("block", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(to).cast("bigint"))))
        return spread.join(blocks, "block").drop("block").mapInArrow(search, found)

    # The longest vectors first: the k-th best among them is a floor for all other blocks.
    nothing = F.udf(lambda rows: np.full(len(rows) // 8, np.iinfo(np.int64).min).tobytes(), "binary")
    against(0, 0, asked.withColumn("floors", nothing("q_rows"))).write.parquet(f"{path}/longest")
    longest = spark.read.parquet(f"{path}/longest")
    if last:
        floors = longest.groupBy("query_row").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
        queries = whole.where("asks").select("row", "id", "vector").join(floors.select(F.col("query_row").alias("row"), "least"), "row", "left")
        longest = longest.unionByName(against(1, last, queries.mapInArrow(_with_floors(QUERY_BLOCK, width), "q_rows binary, q_ids binary, q_vectors binary, floors binary")))
    ranked = longest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_floors(size: int, width: int):
    """Query rows (row, id, vector, least) to blocks that carry each query's floor."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                least = part["least"].fill_null(int(np.iinfo(np.int64).min)).to_numpy()
                columns = [part["row"].to_numpy(), part["id"].to_numpy(), _matrix(part["vector"].to_pylist(), width), least]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns], ["q_rows", "q_ids", "q_vectors", "floors"])

    return pack


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth of the ``embeddings``, against all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)

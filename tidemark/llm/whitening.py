"""Embedding whitening: rows turned and scaled so that their components are uncorrelated, with variance one.

Entries are first rounded down to steps of 1/STEPS and counted in whole numbers, so that
sums over any number of rows are exact and don't depend on their order. The centred
rows are indexed into the blocks of an MLlib BlockMatrix. The product of its transpose
with itself gives their scatter, a matrix of dimensions by dimensions that the driver
takes apart into eigenvectors; the product with these, scaled, projects all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import is_non_finite
from tidemark.llm.tables import load
from tidemark.session import run_path, stage

COMPONENTS = 32
STEPS = 64
OFFSET = 1_000_000
#: Rows and columns of a block: at most 8 MB of doubles.
BLOCK = 1024
#: Parts into which the sum over all rows is split, each one task's work.
ROW_BLOCKS_PER_PART = 64


class Whitening(NamedTuple):
    """Whitened rows, and what was found on the way.

    ``rows`` has ``vec_id``, ``deviation`` and the array ``whitened``. ``explained`` is each
    component's share of the variance; ``identity_error`` is how far the covariance of the
    whitened rows lies from the identity matrix at most.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with finite entries throughout, as whole numbers, of the most common length."""
    broken = F.exists("embedding", lambda c: c.isNull() | is_non_finite(c.cast("double")))
    rows = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~broken & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)
    return rows.select("vec_id", whole.alias("x"), F.monotonically_increasing_id().alias("at"))


def _indexed(rows: DataFrame) -> DataFrame:
    """Rows numbered without gaps: ``at`` counts from a number of its own in each partition."""
    part = F.shiftright("at", 33)
    # One row per partition that wrote the table.
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    first = rows.groupBy(part.alias("part")).agg(F.min("at").alias("first"))
    places = places.join(first, "part").select(F.col("part").alias("own"), (F.col("before") - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(places), part == F.col("own")).withColumn("index", F.col("at") + F.col("shift"))


def _deviation(x: Column, n: int, sums: Column) -> Column:
    """Squared distance from the mean, times n squared; null beyond the range of a long."""
    apart = F.transform(x, lambda v, i: v * n - F.get(sums, i))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, y: F.try_add(total, F.try_multiply(y, y)))


def _local_blocks(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix in blocks."""
    rows, columns = matrix.shape
    parts = []
    for i in range(0, rows, BLOCK):
        for j in range(0, columns, BLOCK):
            part = matrix[i : i + BLOCK, j : j + BLOCK]
            parts.append(((i // BLOCK, j // BLOCK), DenseMatrix(*part.shape, part.ravel(order="F"))))
    return BlockMatrix(spark.sparkContext.parallelize(parts, 1), BLOCK, BLOCK, rows, columns)


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The product of the transpose and the matrix itself, summed over parts of the rows."""
    parts = -(-rows.numRowBlocks // ROW_BLOCKS_PER_PART)
    # The plain product would send all rows to the one task of the one result block.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whiten the column ``embedding`` of all rows; None if no row is usable.

    Rows whose vector is null or empty, or holds a null or non-finite entry, are left out,
    and so are vectors of another length than the most common one (the longer one among
    equals). Repeated ids and vectors count as often as they stand there; other columns
    are ignored. Components without any variance are null in ``whitened``.
    """
    spark = vectors.sparkSession
    rows = stage(_usable(vectors), run_path(spark, "whitening", "vectors"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    height = rows.count()
    rows = _indexed(rows).where(F.size("x") == size)
    totals = [int(s) for s in rows.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(size))).first()]
    sums = F.array(*(F.lit(s).cast("long") for s in totals))

    centred = F.transform("x", lambda v, i: (v * n - F.get(sums, i)) / F.lit(float(n)))
    vectors = rows.select("index", array_to_vector(centred).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), height, size).toBlockMatrix(BLOCK, BLOCK)
    covariance = _scatter(blocks) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    # Below this, an eigenvalue is nothing but rounding.
    real = values > np.finfo(float).eps * size * max(np.trace(covariance), 0)
    explained = [float(v) if r else 0.0 for v, r in zip(values / (np.trace(covariance) or 1), real)]
    if not real.any():
        empty = F.array_repeat(F.lit(None).cast("double"), len(values))
        return Whitening(rows.select("vec_id", _deviation(F.col("x"), n, sums).alias("deviation"), empty.alias("whitened")), n, explained, 0.0)

    projected = blocks.multiply(_local_blocks(spark, directions[:, real] / np.sqrt(values[real]))).toIndexedRowMatrix()
    turned = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    turned = stage(turned.select("index", vector_to_array("vector").alias("turned")), run_path(spark, "whitening", "turned"))
    again = MLUtils.convertVectorColumnsFromML(turned.select("index", array_to_vector("turned").alias("vector")), "vector")
    gram = IndexedRowMatrix(again, n, int(real.sum())).computeGramianMatrix().toArray()
    error = float(np.abs(gram / n - np.eye(len(gram))).max())

    nothing = F.array_repeat(F.lit(None).cast("double"), int((~real).sum()))
    joined = rows.select("index", "vec_id", _deviation(F.col("x"), n, sums).alias("deviation")).join(turned, "index")
    return Whitening(joined.select("vec_id", "deviation", F.concat("turned", nothing).alias("whitened")), n, explained, error)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component: the whitened value, and how good the components are."""
    done = whiten(load(spark, folder, "embeddings"))
    if done is None:
        ids = load(spark, folder, "embeddings").select("vec_id").where(F.lit(False))
        return ids.selectExpr(
            *("vec_id", "0 AS component", "0L AS n", "0L AS deviation"),
            *("0D AS whitened", "0D AS explained", "0D AS identity_error"),
        )
    shares = F.array(*map(F.lit, done.explained))
    rows = done.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(done.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(done.identity_error).alias("identity_error"),
    )

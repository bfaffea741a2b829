"""Whitening of embeddings: uncorrelated components of variance one, by distributed matrix products.

Vectors are centred, numbered and cut into blocks of rows. The blocks' products with their own transpose add
up to the scatter matrix, whose eigenvectors, a small local problem, give the whitening matrix. A second
product applies it to all rows.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, functions as F

from keybridge.llm.columns import map_batches, stored
from keybridge.operators.ids import assign_ids

#: Rows in a block.
ROWS = 4096
#: Steps for each unit of an entry.
GRID = 64
#: Components whose share of the variance is below this are rounding noise.
LEAST_SHARE = 1e-12


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """The matrix of rows (index, array of numbers)."""
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("row")), "row")
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix. It is as small as the rows are wide."""
    # Only the JVM method lets the sum over the blocks be shared out among tasks.
    transposed, java = matrix.transpose(), matrix._java_matrix_wrapper
    splits = min(matrix.numRowBlocks, int(java._sc.getConf().get("spark.sql.shuffle.partitions", "200")))
    product = transposed._java_matrix_wrapper.call("multiply", java._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _rows(matrix: BlockMatrix) -> DataFrame:
    """(index, row) of the matrix."""
    return callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model).select(
        "index", vector_to_array("vector").alias("row")
    )


def _whiten(numbers: DataFrame, width: int, most: int) -> DataFrame | None:
    """The whitened rows of one length; None if nothing varies."""
    spark = numbers.sparkSession
    rows = assign_ids(numbers, ["id"], offset=-1, id_col="index")

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        part = batch.column(0).flatten().to_numpy().reshape(-1, width)
        return pa.RecordBatch.from_arrays([pa.array([part.shape[0]]), pa.array([part.sum(axis=0)])], ["n", "sums"])

    sums = map_batches(rows.select("x"), add, "n long, sums array<long>")
    found = sums.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect()
    n, total = found[0][1], [r[2] for r in found]

    apart = F.zip_with("x", F.array(*map(F.lit, total)), lambda x, s: x * n - s)  # exact: n times the distance from the mean
    rows = stored(rows.select("index", "id", apart.alias("apart")), "centred")
    matrix = _blocks(rows.select("index", F.transform("apart", lambda a: a / F.lit(float(n))).alias("row")), n, width)
    values, vectors = np.linalg.eigh(_scatter(matrix) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values[:most] > LEAST_SHARE * values.sum()).sum()) if values.sum() > 0 else 0
    if not kept:
        return None
    whitening = vectors[:, :kept] / np.sqrt(values[:kept])
    block = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, whitening.ravel(order="F")))], 1)
    projected = stored(_rows(matrix.multiply(BlockMatrix(block, width, kept, width, kept))), "whitened")
    error = np.abs(_scatter(_blocks(projected, n, kept)) / n - np.eye(kept)).max()

    def square(total: Column, a: Column) -> Column:
        return (total + a.cast("decimal(19,0)") * a.cast("decimal(19,0)")).cast("decimal(38,0)")

    return rows.join(projected, "index").select(
        "id",
        F.lit(n).cast("long").alias("n"),
        F.aggregate("apart", F.lit(Decimal(0)).cast("decimal(38,0)"), square).alias("deviation"),
        F.col("row").alias("whitened"),
        F.array(*map(F.lit, (values[:kept] / values.sum()).tolist())).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whiten(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 32) -> DataFrame:
    """(id_column, n, deviation, whitened, explained, identity_error) of every usable vector.

    whitened holds the vector's first components, `most` at the most, by falling variance; over all n vectors each
    has mean 0 and variance 1, and no two are correlated. explained has each component's share of the variance.
    deviation is the squared distance from the mean times n squared, exact, in steps of 1 / GRID, to which
    entries are rounded down. identity_error is how far the covariance of the result is from the identity.

    Vectors that are null, empty or hold null, NaN or infinite entries are left out. Vectors of different
    lengths are whitened apart. Components without variance are left out, and so are vectors that have no
    others, as when all are equal. Ids may be null or repeat. Entries must be far below 2**50 / n.
    """
    vectors = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * GRID).cast("long"))
    numbers = vectors.where((F.size("vector") > 0) & finite).select("id", steps.alias("x"))
    kind = vectors.schema["id"].dataType.simpleString()
    found = df.sparkSession.createDataFrame(
        [], f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    )
    for r in numbers.groupBy(F.size("x").alias("width")).count().orderBy("width").collect():
        part = _whiten(numbers.where(F.size("x") == r.width), r.width, most)
        found = found if part is None else found.union(part)
    return found.withColumnRenamed("id", id_column)

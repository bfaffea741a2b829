"""Near-duplicate vectors by cosine, through a join on parts of the rotated vectors.

For unit vectors, cosine is squared distance in disguise. A rotation keeps distances, and a squared
distance is the sum of those over disjoint blocks of coordinates. So if two vectors are within the limit,
at least one block must be within its share of it. Each block is joined alone, as a range join on its
leading coordinate, then by its own distance; only what passes is compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keybridge.llm.columns import map_batches
from keybridge.llm.components import components
from keybridge.llm.spanning import Groups, in_tiles

BLOCKS = 4
#: Vectors that the rotation is fitted to.
SAMPLE = 4096
#: Most rows that are compared in one task.
TILE = 1 << 15
#: More than single precision can be wrong by in a squared distance of unit vectors.
NEARLY = 1e-5
#: Pairs that are verified at a time.
PAIRS = 1 << 15
#: Coordinates are whole multiples of 1 / GRID: sums of their products are then exact in any order.
GRID = float(1 << 20)


class Rotation:
    """A rotation towards the directions in which a sample varies most, dealt out evenly over the blocks."""

    def __init__(self, sample: np.ndarray, least_cosine: float) -> None:
        width = sample.shape[1]
        _, directions = np.linalg.eigh(sample.T @ sample)
        order = directions[:, ::-1]
        self.blocks = [order[:, k::BLOCKS] for k in range(min(BLOCKS, width))]
        limit = 2 - 2 * least_cosine
        # a share of the squared distance by the number of coordinates, with room for rounding to the grid
        self.shares = [(limit * b.shape[1] / width + 1e-4) * GRID**2 for b in self.blocks]

    def block(self, unit: np.ndarray, k: int) -> np.ndarray:
        return np.rint(unit @ self.blocks[k] * GRID)


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.stack(list(vectors)).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared distance of each row of a from the same row of b; exact for coordinates on the grid."""
    return np.square(a - b).sum(axis=1)


def _factors(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product holds all squared distances between the rows, nearly exact."""
    x = (turned / GRID).astype(np.float32)
    size, one = np.square(x).sum(axis=1, keepdims=True), np.ones((len(x), 1), np.float32)
    return np.hstack((x, size, one)), np.hstack((-2 * x, one, size))


def _links(classes: DataFrame, least_cosine: float) -> DataFrame:
    """(class, n, other) of vectors of one length: n near vectors of a class, or, where n is 0, a link to another class."""
    sample = classes.orderBy(F.xxhash64("class"), "class").limit(SAMPLE).select("vector").toPandas()["vector"]
    rotation = Rotation(_unit(sample), least_cosine)

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit = _unit(batch.column(0).to_numpy(zero_copy_only=False))
        rows, blocks, cells, home = [], [], [], []
        for k, share in enumerate(rotation.shares):
            cell = np.floor(rotation.block(unit, k)[:, 0] / np.sqrt(share) / (1 + 1e-9)).astype(np.int32)
            for step in (0, 1):  # a partner's cell is the same or a neighbour; visits go upwards only
                rows.append(np.arange(len(unit)))
                blocks.append(np.full(len(unit), k, np.int32))
                cells.append(cell + np.int32(step))
                home.append(np.full(len(unit), step == 0))
        taken = batch.take(pa.array(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(np.concatenate(x)) for x in (blocks, cells, home))], [*batch.schema.names, "block", "cell", "home"])

    kinds = dict(classes.dtypes)
    dealt = map_batches(classes, deal, f"vector {kinds['vector']}, class {kinds['class']}, copies long, block int, cell int, home boolean")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        block, ids, copies = int(part["block"].iloc[0]), part["class"].to_numpy(), part["copies"].to_numpy(np.int64)
        home, member, seeker = (part[c].to_numpy(bool) for c in ("home", "member", "seeker"))
        unit = _unit(part["vector"])
        turned = [rotation.block(unit, k) for k in range(block + 1)]
        groups, links = Groups(len(ids)), np.zeros(len(ids), dtype=np.int64)
        members, seekers = np.flatnonzero(member), np.flatnonzero(seeker)
        left, right = _factors(turned[block])
        right, limit = np.ascontiguousarray(right[members].T), np.float32(rotation.shares[block] / GRID**2 + NEARLY)

        def verified(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Those pairs that are near as a whole, and that this block is the first to find."""
            for k in range(block + 1):
                inside = _apart(turned[k][a], turned[k][b]) <= rotation.shares[k]
                keep = inside if k == block else ~inside
                a, b = a[keep], b[keep]
            keep = np.einsum("ij,ij->i", unit[a], unit[b]) >= least_cosine
            return a[keep], b[keep]

        for at in range(0, len(seekers), 256):
            rows = seekers[at : at + 256]
            a, b = np.nonzero(left[rows] @ right <= limit)
            a, b = rows[a], members[b]
            keep = ~home[a] | (ids[a] < ids[b])  # two at home meet twice
            a, b = a[keep], b[keep]
            parts = [verified(a[k : k + PAIRS], b[k : k + PAIRS]) for k in range(0, len(a), PAIRS)]
            a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*parts, strict=True) if parts else ((), ())))
            if not len(a):
                continue
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            rows, of_row = np.unique(a, return_inverse=True)
            others, of_other = np.unique(b, return_inverse=True)
            near = np.zeros((len(rows), len(others)), dtype=bool)
            near[of_row, of_other] = True
            groups.connect(rows, others, near)
        counted = np.flatnonzero(links)
        pairs = np.array(groups.links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({
            "class": np.concatenate((ids[counted], ids[pairs[:, 0]])),
            "n": np.concatenate((links[counted], np.zeros(len(pairs), np.int64))),
            "other": np.concatenate((ids[counted], ids[pairs[:, 1]])),
        })

    return (
        in_tiles(dealt, ["block", "cell"], "class", TILE)
        .groupBy("block", "cell", "near", "far")
        .applyInPandas(compare, f"class {kinds['class']}, n long, other {kinds['class']}")
        .checkpoint()
    )


def near_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """(id_column, n_links, component_id, kept) of every vector.

    n_links counts the other vectors with a cosine of at least least_cosine; component_id is the smallest id
    that links reach, itself included; kept marks the vector that has it. Vectors that are null, empty, zero
    or hold null, NaN or infinite numbers have no links. Only vectors of the same length are compared. Equal
    vectors are compared once, however many there are.
    """
    vectors = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce((F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = vectors.where(usable).groupBy("vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")).checkpoint()
    kind = dict(classes.dtypes)["class"]
    found = df.sparkSession.createDataFrame([], f"class {kind}, n long, other {kind}")
    for r in classes.groupBy(F.size("vector").alias("width")).count().where("count > 1").orderBy("width").collect():
        found = found.union(_links(classes.where(F.size("vector") == r["width"]), least_cosine))
    linked = found.groupBy("class").agg(F.sum("n").alias("links"))
    reached = components(found.where("n = 0").select("class", "other")).withColumnRenamed("node", "class")
    named = classes.join(linked, "class", "left").join(reached, "class", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id")
    )
    return vectors.join(named, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )

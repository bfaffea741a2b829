"""Joining the members of one batch into groups without listing all their pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


class Groups:
    """Disjoint groups of the positions 0 to n - 1. Each group is named by one of its members."""

    def __init__(self, n: int) -> None:
        self.name = np.arange(n, dtype=np.int64)
        self.links: list[tuple[int, int]] = []

    def _root(self, x: int) -> int:
        while self.name[x] != x:
            self.name[x] = self.name[self.name[x]]
            x = int(self.name[x])
        return x

    def connect(self, rows: np.ndarray, columns: np.ndarray, close: np.ndarray) -> None:
        """Joins positions rows[i] and columns[j] wherever close[i, j]; keeps one link for each join."""
        if not close.any():
            return
        while True:
            while not np.array_equal(up := self.name[self.name], self.name):
                self.name = up
            near = np.flatnonzero(close.any(axis=1))
            rows, close = rows[near], close[near] & (self.name[rows[near]][:, None] != self.name[columns][None, :])
            left = np.flatnonzero(close.any(axis=1))
            if not len(left):
                return
            for x, y in zip(rows[left].tolist(), columns[close[left].argmax(axis=1)].tolist(), strict=True):
                if (a := self._root(x)) != (b := self._root(y)):
                    self.name[max(a, b)] = min(a, b)
                    self.links.append((x, y))


def in_tiles(dealt: DataFrame, keys: list[str], row: str, most: int) -> DataFrame:
    """Splits the comparisons within each group of rows into tiles that a task can hold.

    dealt: rows with the columns `keys`, an identifying column `row` and a flag `home`. Those at home are
    compared with all rows of their group. A group of up to `most` rows is one tile. Larger groups are cut
    into parts, and each two parts are a tile, so that every comparison takes place in exactly one. Adds
    columns near and far (the tile), member and seeker (the row's parts in it). There must be few groups.
    """
    sizes = dealt.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias("_parts"))
    parts = F.sequence(F.lit(0), F.col("_parts") - 1)
    place = lambda near, far, member, seeker: F.struct(near.alias("near"), far.alias("far"), member.alias("member"), seeker.alias("seeker"))
    own, home = F.col("_own"), F.col("home")
    seeking = F.transform(parts, lambda k: place(k, own, home & (k == own), F.lit(True)))
    sought = F.transform(F.filter(parts, lambda k: home & (k != own)), lambda k: place(own, k, F.lit(True), F.lit(False)))
    return (
        dealt.join(F.broadcast(sizes), keys)
        .withColumn("_own", F.pmod(F.xxhash64(row), F.col("_parts")).cast("int"))
        .withColumn("_place", F.explode(F.concat(seeking, sought)))
        .select(*dealt.columns, "_place.*")
    )

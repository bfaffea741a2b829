"""Integration jobs: extend the dimension, translate and append facts, quarantine the rest.

Also the maintenance jobs built from the same joins: rerunning an integration
without duplicates, cascading deletes and key updates along foreign keys, and
repairing a partial load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keybridge.session import new_run_dir, work_dir
from keybridge.operators.checks import CheckFailed
from keybridge.operators.ids import assign_ids
from keybridge.operators.keys import translate_keys, unmatched
from keybridge.plans.food_specs import FACT_COLUMNS, FOOD_NUTRIENT, UNMATCH_REASON


#: Why a match is set aside.
NO_COMPOUND = "nutrient_code is empty"


class KeyConflict(CheckFailed):
    pass


def key_conflicts(dim: DataFrame, staged_desc: DataFrame) -> DataFrame:
    """Staged compound codes that already exist as dimension ids."""
    return staged_desc.select("nutrient_code").join(
        dim.select(F.col("id").alias("nutrient_code")), "nutrient_code", "left_semi"
    )


def compound_members(staged_desc: DataFrame) -> DataFrame:
    """Staged compounds as dimension rows: code to id, blank unit to 'mg', flagged."""
    return staged_desc.select(
        F.col("nutrient_code").cast("bigint").alias("id"),
        F.col("flavonoid_description").alias("name"),
        F.coalesce(F.col("unit"), F.lit("mg")).alias("unit_name"),
        F.lit(None).cast("decimal(6,1)").alias("nutrient_nbr"),
        F.lit(None).cast("decimal(8,2)").alias("rank"),
        F.lit(1).alias("is_flavonoid"),
        F.col("flavonoid_class"),
    )


def fail_on(conflicts: DataFrame, what: str) -> None:
    """Stop with :class:`KeyConflict` if there are any rows; all of them are stored where the message says."""
    if count := conflicts.count():
        path = new_run_dir(conflicts.sparkSession, "key-conflicts")
        conflicts.write.parquet(path)
        raise KeyConflict(f"{what}: {count}, listed in {path}")


def extend_dimension(dim: DataFrame, staged_desc: DataFrame, check: bool = True) -> DataFrame:
    """The dimension plus the staged compounds; any key conflict fails before anything is built."""
    if check:
        fail_on(key_conflicts(dim, staged_desc), "staged codes already in the dimension")
    return dim.unionByName(compound_members(staged_desc))


def matches(staged_vals: DataFrame, bridge: DataFrame) -> DataFrame:
    """Staged values translated to ``fdc_id``: one row per staged row and bridge row pair."""
    return translate_keys(staged_vals, bridge, "food_code", "fdc_id").select(
        F.col("fdc_id"),
        F.col("nutrient_code").alias("nutrient_id"),
        F.col("nutrient_value").cast("decimal(14,4)").alias("amount"),
        F.col("id").alias("staged_id"),
    )


def candidates(staged_vals: DataFrame, bridge: DataFrame) -> DataFrame:
    """The matches that can become fact rows: those with a compound."""
    return matches(staged_vals, bridge).where(F.col("nutrient_id").isNotNull())


def set_aside(staged_vals: DataFrame, bridge: DataFrame) -> DataFrame:
    """The matches that no fact row can hold, with the reason."""
    rows = matches(staged_vals, bridge).where(F.col("nutrient_id").isNull())
    return rows.select("staged_id", "fdc_id", "nutrient_id", "amount", F.lit(NO_COMPOUND).alias("reason"))


def fact_offset(fact: DataFrame) -> int:
    """Highest fact id in use, 0 for an empty fact: new ids start above it."""
    return int(fact.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def as_fact(df: DataFrame) -> DataFrame:
    """Rows in the fact table's column order; absent columns are NULL."""
    types = {c.name: c.dtype for c in FOOD_NUTRIENT.columns}
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in FACT_COLUMNS]
    )


def integrate_facts(fact: DataFrame, staged_vals: DataFrame, bridge: DataFrame, offset: int | None = None) -> DataFrame:
    """Rows to append: ids ``offset + 1 ..`` in (fdc_id, nutrient_id, staged id) order."""
    if offset is None:
        offset = fact_offset(fact)
    rows = assign_ids(candidates(staged_vals, bridge), ["fdc_id", "nutrient_id", "staged_id"], offset=offset)
    return as_fact(rows)


def quarantine(staged_vals: DataFrame, bridge: DataFrame, reason: str = UNMATCH_REASON) -> DataFrame:
    """Staged rows without a bridge entry, unchanged, numbered 1.. in staged order, with a reason."""
    rows = unmatched(staged_vals, bridge, "food_code").withColumnRenamed("id", "staged_id")
    audit = assign_ids(rows, ["staged_id"], offset=0)
    return audit.select(
        "id", "food_code", "nutrient_code", "start_date", "end_date", "nutrient_value",
        F.lit(reason).alias("unmatch_reason"),
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows not matching ``cond``; rows where ``cond`` is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def cascade_delete(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str, cond: Column
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parent rows matching ``cond`` and every child row referring to them by ``key``.

    Child rows whose key is in no parent row are kept.
    """
    doomed = parent.where(F.coalesce(cond, F.lit(False))).select(key).distinct()
    kept_parent = delete_where(parent, cond)
    kept = {name: df.join(doomed, key, "left_anti").select(*df.columns) for name, df in children.items()}
    return kept_parent, kept


def cascade_delete_through(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], references: Sequence[tuple[str, str, str]], start: str, cond: Column
) -> dict[str, DataFrame]:
    """Delete the rows of table ``start`` matching ``cond`` and all rows that refer to deleted ones, however indirectly.

    ``keys`` names the key column of each table that others refer to; ``references`` lists (child table, its column,
    parent table).  References may form chains of any length and circles.  Rows whose reference is NULL or in no
    parent row are kept.  Returns every table with the rows it keeps.

    Each round follows only the keys deleted in the round before, so there are as many rounds as the longest chain.
    """
    work_dir(tables[start].sparkSession)
    first = tables[start].where(F.coalesce(cond, F.lit(False))).select(F.col(keys[start]).alias("_kb_gone"))
    latest = {start: first.where("_kb_gone IS NOT NULL").distinct().checkpoint()}
    gone = dict(latest)
    while latest:
        found: dict[str, DataFrame] = {}
        for child, column, parent in references:
            if parent in latest and child in keys:
                rows = tables[child].join(latest[parent], F.col(column) == F.col("_kb_gone"), "left_semi")
                rows = rows.select(F.col(keys[child]).alias("_kb_gone")).where("_kb_gone IS NOT NULL")
                found[child] = found[child].union(rows) if child in found else rows
        latest = {}
        for name, rows in found.items():
            fresh = (rows.join(gone[name], "_kb_gone", "left_anti") if name in gone else rows).distinct().checkpoint()
            if fresh.head(1):
                latest[name] = fresh
                gone[name] = gone[name].union(fresh) if name in gone else fresh
    kept = {name: delete_where(df, cond) if name == start else df for name, df in tables.items()}
    for child, column, parent in references:
        if parent in gone:
            kept[child] = kept[child].join(gone[parent], F.col(column) == F.col("_kb_gone"), "left_anti")
    return kept


def remap_key(df: DataFrame, key_map: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` by its new value where the map has one; other rows unchanged.

    ``key_map`` has columns ``old_key`` and ``new_key``, one row per old key.
    """
    m = key_map.select(F.col("old_key").alias("_kb_old"), F.col("new_key").alias("_kb_new"))
    joined = df.join(m, df[key] == m["_kb_old"], "left")
    return joined.select(
        *[F.coalesce(F.col("_kb_new"), F.col(key)).alias(key) if c == key else F.col(c) for c in df.columns],
        F.col("_kb_new").isNotNull().alias("_kb_changed"),
    )


def key_collisions(parent: DataFrame, key_map: DataFrame, key: str) -> DataFrame:
    """New keys that already exist in the parent, or that two old keys share."""
    existing = key_map.join(parent.select(F.col(key).alias("new_key")), "new_key", "left_semi").select("new_key")
    shared = key_map.groupBy("new_key").count().where(F.col("count") > 1).select("new_key")
    return existing.unionByName(shared)


def cascade_update(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str, key_map: DataFrame
) -> dict[str, DataFrame]:
    """Change parent keys by ``key_map`` and carry them into every child row.

    Fails, changing nothing, when a new key collides.  Each result carries a
    boolean ``_kb_changed`` column marking rows whose key changed.
    """
    fail_on(key_collisions(parent, key_map, key), "new keys collide with existing keys")
    out = {"__parent__": remap_key(parent, key_map, key)}
    for name, df in children.items():
        out[name] = remap_key(df, key_map, key)
    return out

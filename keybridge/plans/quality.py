"""Data-quality jobs: reconciliation, referential integrity, profiles and integration checks.

Check suites share the shape ``check, observed, expected, passed`` (or
``check, observed`` where nothing is expected).  Figures are independent
aggregates; each is planned once, and counts over keys use semi and anti joins
rather than collecting keys anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keybridge.functions import blank_to_null, exact_mean, fold_text, match_key, parse_date, percent
from keybridge.operators.checks import check_suite, count_of, figures
from keybridge.operators.keys import orphans, unmatched, unmatched_outer
from keybridge.operators.profile import distribution, null_profile, summarize
from keybridge.operators.topk import top_k
from keybridge.plans.food_specs import BRANDED_DATE_FORMATS, JUNK_FOOD_KEY
from keybridge.plans.integrate import candidates, key_conflicts
from keybridge.plans.warehouse import WAREHOUSE_SQL, exact_mean_sql

# ------------------------------------------------------------------ profiles


def data_type_distribution(food: DataFrame) -> DataFrame:
    """Foods per data_type (exact text; NULL its own group), largest first."""
    return distribution(food, "data_type", "cnt").select("data_type", F.col("cnt").cast("bigint"))


def data_type_share(food: DataFrame) -> DataFrame:
    """Foods per data_type with their share of all foods, to one decimal."""
    return distribution(food, "data_type", "cnt", share_col="share_pct", share_scale=1, share_precision=5)


def distinct_value_counts(columns: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Exact distinct counts of ``{(table, column): frame}``; NULL and '' are not values."""
    spark = next(iter(columns.values())).sparkSession
    figs = {
        f"{t}.{c}": df.select(F.count_distinct(blank_to_null(F.col(c).cast("string")))).scalar()
        for (t, c), df in columns.items()
    }
    wide = spark.range(1).select(*[v.alias(k) for k, v in figs.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"`{t}.{c}`").cast("bigint").alias("distinct_cnt"))
        for (t, c) in columns
    ])))


def amount_summary(fact: DataFrame) -> DataFrame:
    """Rows, NULL and zero amounts, min, max and exact mean of the fact amount."""
    return summarize(fact, "amount").select(
        F.col("row_cnt").cast("bigint"), F.col("null_cnt").cast("bigint"), F.col("zero_cnt").cast("bigint"),
        "min_amount", "max_amount", "avg_amount",
    )


FACT_NULL_COLUMNS = {
    "null_amount": "amount", "null_data_points": "data_points", "null_derivation_id": "derivation_id",
    "null_min": "min", "null_max": "max", "null_median": "median", "null_loq": "loq",
    "null_footnote": "footnote", "null_min_year": "min_year_acquired", "null_pct_dv": "percent_daily_value",
}


def fact_null_profile(fact: DataFrame) -> DataFrame:
    """NULLs of the ten optional fact columns, in one scan."""
    return null_profile(fact, FACT_NULL_COLUMNS)


def duplicate_fact_keys(raw_fact: DataFrame) -> DataFrame:
    """(fdc_id, nutrient_id) pairs under two or more distinct fact ids."""
    per_id = raw_fact.groupBy("fdc_id", "nutrient_id", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("fdc_id", "nutrient_id").agg(
        F.count(F.lit(1)).alias("id_cnt"), F.sum("n").alias("row_cnt")
    ).where(F.col("id_cnt") > 1).select(
        "fdc_id", "nutrient_id", F.col("id_cnt").cast("bigint"), F.col("row_cnt").cast("bigint")
    )


def repeated_fact_ids(raw_fact: DataFrame) -> DataFrame:
    """Fact ids on two or more rows; ``distinct_rows`` is 1 when the repeats are copies."""
    per_row = raw_fact.groupBy(*raw_fact.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("id").agg(
        F.sum("n").alias("row_cnt"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("row_cnt") > 1).select("id", F.col("row_cnt").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def duplicate_flavval_pairs(values: DataFrame) -> DataFrame:
    """Staged (food_code, nutrient_code) pairs on two or more rows."""
    return values.groupBy("food_code", "nutrient_code").agg(
        F.count(F.lit(1)).alias("row_cnt"), F.count_distinct("nutrient_value").alias("distinct_values")
    ).where(F.col("row_cnt") > 1).select(
        "food_code", "nutrient_code", F.col("row_cnt").cast("bigint"), F.col("distinct_values").cast("bigint")
    )


def max_fact_id(raw_fact: DataFrame) -> DataFrame:
    return raw_fact.agg(F.coalesce(F.max(F.col("id").cast("bigint")), F.lit(0)).cast("bigint").alias("max_id"))


def shared_food_codes(dictionary: DataFrame, bridge: DataFrame) -> DataFrame:
    """Dictionary codes the bridge also knows, with the number of bridge rows per code."""
    codes = dictionary.select("food_code").where(F.col("food_code").isNotNull()).distinct()
    per_code = bridge.groupBy("food_code").agg(F.count(F.lit(1)).cast("bigint").alias("bridge_rows"))
    return codes.join(per_code, "food_code")


def retired_food_codes(dictionary: DataFrame, values: DataFrame, bridge: DataFrame) -> DataFrame:
    """Dictionary codes no bridge row has, with their staged value rows (0 when none)."""
    gone = dictionary.join(bridge.select("food_code"), "food_code", "left_anti")
    per_code = values.groupBy("food_code").agg(F.count(F.lit(1)).alias("value_rows"))
    return gone.join(per_code, "food_code", "left").select(
        "food_code", "main_food_description", F.coalesce(F.col("value_rows"), F.lit(0)).cast("bigint").alias("value_rows")
    )


def new_bridge_codes(bridge: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Bridge codes the workbook dictionary does not know, with their distinct foods."""
    fresh = bridge.where(F.col("food_code").isNotNull()).join(dictionary.select("food_code"), "food_code", "left_anti")
    return fresh.groupBy("food_code").agg(F.count_distinct("fdc_id").cast("bigint").alias("foods"))


# ------------------------------------------------------------------ reconciliation


def source_record_count(name: str, raw: DataFrame) -> DataFrame:
    """Records of an export: exact repeats count once; for food the junk key is left out."""
    df = raw
    if name == "food":
        key = F.col("fdc_id").cast("string").try_cast("bigint")
        df = df.where(~F.coalesce(key == F.lit(JUNK_FOOD_KEY), F.lit(False)))
    return df.distinct()


def reconcile_row_counts(raw: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Loaded rows against source records per export; a loss fails the check."""
    spark = next(iter(raw.values())).sparkSession
    rows = []
    for name in raw:
        rows.append((name, count_of(loaded[name]), count_of(source_record_count(name, raw[name]))))
    wide = spark.range(1).select(
        *[c.alias(f"o_{n}") for n, c, _ in rows], *[c.alias(f"e_{n}") for n, _, c in rows]
    )
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(n).alias("check"), F.col(f"o_{n}").cast("bigint").alias("observed"),
            F.col(f"e_{n}").cast("bigint").alias("expected"),
            (F.col(f"o_{n}") == F.col(f"e_{n}")).alias("passed"),
        )
        for n, _, _ in rows
    ])))


def _orphan_sets(t: dict[str, DataFrame]) -> dict[str, tuple[str, str, DataFrame, str]]:
    """Per foreign key: (fk name, child key column, orphan rows, foreign key column).

    Exact repeats of a fact row count once.  Whether a row is an orphan
    depends only on the row, so repeats are removed from the (few) orphans
    after the anti join rather than from the whole fact before it.
    """
    food = t["food"].select("fdc_id")
    nutrient = t["nutrient"].select("id")
    fact = t["food_nutrient"]
    return {
        "orphan_survey_fndds": ("survey_fndds_food.fdc_id", "fdc_id",
                                orphans(t["survey_fndds_food"], food, "fdc_id", "fdc_id"), "fdc_id"),
        "orphan_sr_legacy": ("sr_legacy_food.fdc_id", "fdc_id",
                             orphans(t["sr_legacy_food"], food, "fdc_id", "fdc_id"), "fdc_id"),
        "orphan_branded": ("branded_food.fdc_id", "fdc_id",
                           orphans(t["branded_food"], food, "fdc_id", "fdc_id"), "fdc_id"),
        "orphan_fn_food": ("food_nutrient.fdc_id", "id", orphans(fact, food, "fdc_id", "fdc_id").distinct(), "fdc_id"),
        "orphan_fn_nutrient": ("food_nutrient.nutrient_id", "id",
                               orphans(fact, nutrient, "nutrient_id", "id").distinct(), "nutrient_id"),
    }


def fk_orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows of each of the five foreign keys, in one row; exact fact repeats count once."""
    spark = tables["food"].sparkSession
    sets = _orphan_sets(tables)
    return spark.range(1).select(
        *[F.coalesce(count_of(df), F.lit(0)).cast("bigint").alias(name) for name, (_, _, df, _) in sets.items()]
    )


def fk_orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every orphan: the broken foreign key, the child row's key and the missing value."""
    parts = [
        df.select(F.lit(fk).alias("fk"), F.col(child_key).cast("bigint").alias("child_key"),
                  F.col(col).cast("bigint").alias("missing_key"))
        for fk, child_key, df, col in _orphan_sets(tables).values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def subtype_consistency(food: DataFrame, subtypes: dict[str, DataFrame]) -> DataFrame:
    """Per subtype: foods of that data_type against the rows of the subtype table."""
    spark = food.sparkSession
    parts = []
    for name, table in subtypes.items():
        typed = food.where(F.col("data_type") == name).select("fdc_id")
        keys = table.select("fdc_id")
        parts.append(spark.range(1).select(
            F.lit(name).alias("data_type"),
            count_of(typed).cast("bigint").alias("food_cnt"),
            count_of(table).cast("bigint").alias("subtype_cnt"),
            count_of(typed.join(keys, "fdc_id", "left_anti")).cast("bigint").alias("missing_cnt"),
            count_of(keys.join(typed, "fdc_id", "left_anti")).cast("bigint").alias("extra_cnt"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "passed", (F.col("food_cnt") == F.col("subtype_cnt")) & (F.col("missing_cnt") == 0) & (F.col("extra_cnt") == 0)
    )


# ------------------------------------------------------------------ staging and integration checks


def dimension_extension_checks(before: DataFrame, staged: DataFrame, after: DataFrame) -> DataFrame:
    """Sizes, flags, key conflicts, classes and staged members, before and after the extension."""
    spark = before.sparkSession
    codes = staged.select(F.col("nutrient_code").alias("id"))
    observed = {
        "size_before": count_of(before),
        "flagged_before": count_of(before.where(F.col("is_flavonoid") == 1)),
        "key_conflicts": count_of(key_conflicts(before, staged)),
        "size_after": count_of(after),
        "flagged_after": count_of(after.where(F.col("is_flavonoid") == 1)),
        "distinct_classes": after.select(F.count_distinct("flavonoid_class")).scalar(),
        "staged_found": count_of(codes.join(after.select("id"), "id", "left_semi")),
        "staged_missing": count_of(codes.join(after.select("id"), "id", "left_anti")),
    }
    staged_rows = count_of(staged)
    expected = {
        "flagged_before": 0,
        "key_conflicts": 0,
        "size_after": F.col("size_before") + staged_rows,
        "flagged_after": staged_rows,
        "distinct_classes": staged.select(F.count_distinct("flavonoid_class")).scalar(),
        "staged_found": staged_rows,
        "staged_missing": 0,
    }
    return check_suite(spark, observed, expected)


def _pairs_repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def staging_cross_checks(values: DataFrame, staged_desc: DataFrame, dictionary: DataFrame,
                         bridge: DataFrame, dim: DataFrame) -> DataFrame:
    """The staged workbook against the dimension, the bridge and its own dictionary."""
    spark = values.sparkSession
    value_codes = values.select("food_code").where(F.col("food_code").isNotNull()).distinct()
    dict_codes = dictionary.select("food_code").where(F.col("food_code").isNotNull()).distinct()
    observed = {
        "value_rows": count_of(values),
        "dimension_conflicts": count_of(key_conflicts(dim, staged_desc)),
        "matched_rows": count_of(values.join(bridge.select("food_code"), "food_code", "left_semi")),
        "unmatched_rows": count_of(unmatched(values, bridge, "food_code")),
        "value_codes": count_of(value_codes),
        "dictionary_codes": count_of(dict_codes),
        "undefined_codes": count_of(value_codes.join(dict_codes, "food_code", "left_anti")),
        "codes_in_bridge": count_of(dict_codes.join(bridge.select("food_code"), "food_code", "left_semi")),
        "duplicate_pairs": count_of(_pairs_repeated(values, ["food_code", "nutrient_code"])),
    }
    return figures(spark, observed)


def _by_nutrient(rows: DataFrame, dim: DataFrame) -> Column:
    """(orphans, unflagged) of fact rows: those whose nutrient the dimension lacks, and those of an ordinary one."""
    counts = rows.groupBy("nutrient_id").agg(F.count(F.lit(1)).alias("n"))
    flags = dim.groupBy(F.col("id").alias("nutrient_id")).agg(F.min("is_flavonoid").alias("flag"), F.lit(True).alias("known"))
    n = F.col("n")
    return counts.join(flags, "nutrient_id", "left").select(F.struct(
        F.coalesce(F.sum(F.when(F.col("known").isNull(), n)), F.lit(0)).alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("flag") == 0, n)), F.lit(0)).alias("unflagged"),
    )).scalar()


def pre_insert_checks(values: DataFrame, bridge: DataFrame, fact: DataFrame, food: DataFrame,
                      dim: DataFrame) -> DataFrame:
    """Dry run of the append: count, overlaps, broken keys, fit, NULLs, duplicates, fan-out."""
    spark = values.sparkSession
    cand = candidates(values, bridge)
    value = F.col("nutrient_value")
    rows = cand.select(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount").isNull()).alias("nulls"))).scalar()
    observed = {
        "rows_to_insert": rows["n"],
        "pairs_in_fact": count_of(cand.join(fact.select("fdc_id", "nutrient_id"), ["fdc_id", "nutrient_id"], "left_semi")),
        "missing_food": count_of(cand.join(food.select("fdc_id"), "fdc_id", "left_anti")),
        "missing_nutrient": _by_nutrient(cand, dim)["orphans"],
        "value_overflow": count_of(values.where(value.isNotNull() & value.try_cast("decimal(14,4)").isNull())),
        "null_values": rows["nulls"],
        "staged_duplicate_pairs": count_of(_pairs_repeated(values, ["food_code", "nutrient_code"])),
        "fanout_codes": count_of(_pairs_repeated(bridge.where(F.col("food_code").isNotNull()), ["food_code"])),
        "fact_rows_before": count_of(fact),
    }
    expected = {"pairs_in_fact": 0, "missing_food": 0, "missing_nutrient": 0, "value_overflow": 0,
                "staged_duplicate_pairs": 0, "fanout_codes": 0}
    return check_suite(spark, observed, expected)


def post_insert_checks(fact_before: DataFrame, fact_after: DataFrame, offset: int, food: DataFrame,
                       dim: DataFrame) -> DataFrame:
    """After the append: row delta, id range, keys, amount summary, orphans, flags, duplicate pairs.

    The new rows are grouped once by food and compound; all figures about them come from these groups.
    """
    spark = fact_after.sparkSession
    a, n = F.col("amount"), F.count(F.lit(1))
    new = fact_after.where(F.col("id") > F.lit(offset))
    pairs = new.groupBy("fdc_id", "nutrient_id").agg(
        n.alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.count(a).alias("amounts"),
        F.min(a).alias("least"), F.max(a).alias("most"), F.sum(a).alias("total"),
    )
    found = pairs.select(F.struct(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("low").alias("min_id"), F.max("high").alias("max_id"),
        F.count_distinct("fdc_id").alias("foods"), F.count_distinct("nutrient_id").alias("nutrients"),
        F.coalesce(F.sum(F.col("n") - F.col("amounts")), F.lit(0)).alias("nulls"),
        F.min("least").alias("least"), F.max("most").alias("most"),
        exact_mean(F.sum("total"), F.sum("amounts")).alias("mean"), F.count_if(F.col("n") > 1).alias("repeated"),
    )).scalar()
    keys = _by_nutrient(new, dim)
    observed = {
        "row_delta": count_of(fact_after) - count_of(fact_before),
        "min_new_id": found["min_id"],
        "max_new_id": found["max_id"],
        "distinct_foods": found["foods"],
        "distinct_nutrients": found["nutrients"],
        "null_amount": found["nulls"],
        "min_amount": found["least"],
        "max_amount": found["most"],
        "avg_amount": found["mean"],
        "orphan_food": count_of(orphans(new, food, "fdc_id", "fdc_id")),
        "orphan_nutrient": keys["orphans"],
        "unflagged": keys["unflagged"],
        "duplicate_pairs": found["repeated"],
    }
    expected = {
        "row_delta": found["n"],
        "min_new_id": F.lit(offset) + F.lit(1),
        "max_new_id": F.lit(offset) + found["n"],
        "orphan_food": 0, "orphan_nutrient": 0, "unflagged": 0, "duplicate_pairs": 0,
    }
    return check_suite(spark, observed, expected, dtype="decimal(38,4)")


def conservation_check(values: DataFrame, bridge: DataFrame, fact: DataFrame, dim: DataFrame,
                       audit: DataFrame, audit_before: DataFrame | None = None) -> DataFrame:
    """Matched plus unmatched equals staged; the audit started empty; both anti-join forms agree."""
    spark = values.sparkSession
    flagged = dim.where(F.col("is_flavonoid") == 1).select(F.col("id").alias("nutrient_id"))
    matched = count_of(fact.select("nutrient_id").join(flagged, "nutrient_id", "left_semi"))
    unmatched_cnt = count_of(audit)
    not_exists = unmatched(values, bridge, "food_code")
    outer = unmatched_outer(values, bridge, "food_code")
    disagree = count_of(not_exists.exceptAll(outer)) + count_of(outer.exceptAll(not_exists))
    before = count_of(audit_before) if audit_before is not None else F.lit(0)
    staged = count_of(values)
    observed = {
        "staged": staged,
        "matched": matched,
        "unmatched": unmatched_cnt,
        "audit_before": before,
        "balance": matched + unmatched_cnt,
        "anti_join_agree": F.when(disagree == 0, F.lit(1)).otherwise(F.lit(0)),
    }
    expected = {"audit_before": 0, "balance": F.col("staged"), "anti_join_agree": 1}
    return check_suite(spark, observed, expected)


def total_equals_components(appended: DataFrame, staged_desc: DataFrame) -> DataFrame:
    """Per food with a total row: the stored total against the exact sum of its components."""
    roles = staged_desc.select(
        F.col("nutrient_code").alias("nutrient_id"), F.col("flavonoid_class").isNull().alias("is_total")
    )
    rows = appended.select("fdc_id", "nutrient_id", "amount").join(roles, "nutrient_id")
    per_food = rows.groupBy("fdc_id").agg(
        F.count_if(F.col("is_total")).alias("_totals"),
        F.sum(F.when(F.col("is_total"), F.col("amount"))).alias("total_amount"),
        F.sum(F.when(~F.col("is_total"), F.col("amount"))).alias("component_sum"),
    ).where(F.col("_totals") > 0)
    total = F.col("total_amount").cast("decimal(24,4)")
    comp = F.coalesce(F.col("component_sum"), F.lit(0)).cast("decimal(24,4)")
    return per_food.select(
        "fdc_id", total.alias("total_amount"), comp.alias("component_sum"),
        F.coalesce(total == comp, F.lit(False)).alias("passed"),
    )


# ------------------------------------------------------------------ unmatched rows and recovery


def unmatched_by_nutrient(audit: DataFrame) -> DataFrame:
    v = F.col("nutrient_value")
    return audit.groupBy("unmatch_reason", "nutrient_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_cnt"),
        F.count_if(v.isNull()).cast("bigint").alias("null_values"),
        F.count_if(v == 0).cast("bigint").alias("zero_values"),
    )


def unmatched_code_prefixes(audit: DataFrame, digits: int = 2) -> DataFrame:
    """Audit rows by leading code digits; a full grid has codes x nutrients rows."""
    grouped = audit.withColumn("code_prefix", F.substring(F.col("food_code").cast("string"), 1, digits))
    return grouped.groupBy("code_prefix").agg(
        F.count_distinct("food_code").cast("bigint").alias("codes"),
        F.count_distinct("nutrient_code").cast("bigint").alias("nutrients"),
        F.count(F.lit(1)).cast("bigint").alias("row_cnt"),
    ).withColumn("full_grid", F.col("row_cnt") == F.col("codes") * F.col("nutrients"))


def unmatched_top_food_codes(audit: DataFrame, dictionary: DataFrame, k: int = 10) -> DataFrame:
    per_code = audit.groupBy("food_code").agg(F.count(F.lit(1)).cast("bigint").alias("row_cnt"))
    top = top_k(per_code, [F.desc("row_cnt"), F.asc("food_code")], k)
    # At most k rows: broadcast into the dictionary scan.
    desc = dictionary.select("food_code", "main_food_description").join(F.broadcast(top.select("food_code")), "food_code")
    return top.join(desc, "food_code", "left").select(
        F.col("position").cast("int"), "food_code", "main_food_description", "row_cnt"
    )


def _unmatched_codes_with_text(audit: DataFrame, dictionary: DataFrame) -> DataFrame:
    codes = audit.select("food_code").where(F.col("food_code").isNotNull()).distinct()
    return codes.join(dictionary.select("food_code", "main_food_description"), "food_code", "left")


def _food_keys(food: DataFrame) -> DataFrame:
    return food.where(F.col("description").isNotNull()).select(
        "fdc_id", "description",
        fold_text("description", rtrim=True).alias("_eq"), match_key("description").alias("_norm"),
    )


def recovery_analysis(audit: DataFrame, dictionary: DataFrame, food: DataFrame) -> DataFrame:
    """Unmatched codes that each text strategy could recover against food descriptions."""
    spark = audit.sparkSession
    codes = _unmatched_codes_with_text(audit, dictionary)
    texts = codes.where(F.col("main_food_description").isNotNull()).select(
        "food_code",
        fold_text("main_food_description", rtrim=True).alias("_eq"),
        match_key("main_food_description").alias("_norm"),
    )
    foods = _food_keys(food)
    total = count_of(codes)
    # Distinct food keys first: a description shared by many foods is one key, not a hot one.
    recovered = {
        "equal_text": count_of(texts.join(foods.select("_eq").distinct(), "_eq", "left_semi")),
        "normalized_text": count_of(texts.join(foods.select("_norm").distinct(), "_norm", "left_semi")),
    }
    parts = [
        spark.range(1).select(F.lit(s).alias("strategy"), c.cast("bigint").alias("recovered"), total.cast("bigint").alias("total"))
        for s, c in recovered.items()
    ]
    return parts[0].unionByName(parts[1]).withColumn(
        "pct", percent(F.col("recovered"), F.col("total"), 2, precision=5)
    )


def recovery_candidates(audit: DataFrame, dictionary: DataFrame, food: DataFrame) -> DataFrame:
    """Pairs of unmatched code and food whose texts match once lower-cased and trimmed."""
    codes = _unmatched_codes_with_text(audit, dictionary).where(F.col("main_food_description").isNotNull())
    left = codes.select("food_code", "main_food_description", match_key("main_food_description").alias("_norm"))
    pairs = left.join(_food_keys(food), "_norm")
    return pairs.select(
        "food_code", "fdc_id", "main_food_description", "description",
        F.when(fold_text("main_food_description", rtrim=True) == F.col("_eq"), F.lit("equal_text"))
        .otherwise(F.lit("normalized_text")).alias("strategy"),
    )


def description_collation_groups(food: DataFrame) -> DataFrame:
    """Descriptions equal ignoring case, accents and trailing spaces, yet spelled differently."""
    keyed = food.where(F.col("description").isNotNull()).select(
        "description", fold_text("description", rtrim=True).alias("_key")
    )
    per_spelling = keyed.groupBy("_key", "description").agg(F.count(F.lit(1)).alias("n"))
    groups = per_spelling.groupBy("_key").agg(
        F.min("description").alias("representative"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("foods"),
    )
    return groups.where(F.col("spellings") >= 2).select(
        "representative", F.col("spellings").cast("bigint"), F.col("foods").cast("bigint")
    )


# ------------------------------------------------------------------ raw export audits


def branded_date_parse_audit(raw_branded: DataFrame,
                             columns=("modified_date", "available_date", "discontinued_date")) -> DataFrame:
    """Per date column: blank, ISO, other accepted format, and unparseable values."""
    iso, *others = BRANDED_DATE_FORMATS
    aggs = []
    for i, c in enumerate(columns):
        v = blank_to_null(F.col(c).cast("string"))
        is_iso = parse_date(v, iso).isNotNull()
        is_other = ~is_iso & F.coalesce(*[parse_date(v, f) for f in others]).isNotNull()
        aggs += [
            F.count_if(v.isNull()).alias(f"b{i}"),
            F.count_if(is_iso).alias(f"i{i}"),
            F.count_if(is_other).alias(f"o{i}"),
            F.count_if(v.isNotNull() & ~is_iso & ~is_other).alias(f"f{i}"),
        ]
    wide = raw_branded.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"b{i}").cast("bigint").alias("blank_cnt"),
            F.col(f"i{i}").cast("bigint").alias("iso_cnt"), F.col(f"o{i}").cast("bigint").alias("other_format_cnt"),
            F.col(f"f{i}").cast("bigint").alias("failed_cnt"),
        )
        for i, c in enumerate(columns)
    ])))


def conform_rejects(rejected: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of several loads: table, key and every violated rule."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.col("fdc_id").try_cast("bigint").alias("fdc_id"), "reasons")
        for name, df in rejected.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def core_load_verification(loaded: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts, orphans, fact NULLs and the food type distribution as one list of figures."""
    spark = loaded["food"].sparkSession
    observed = {f"rows.{name}": count_of(df) for name, df in loaded.items()}
    orphan_row = fk_orphan_audit(raw)
    for c in orphan_row.columns:
        observed[f"orphans.{c}"] = orphan_row.select(c).scalar()
    nulls = fact_null_profile(loaded["food_nutrient"])
    for c in nulls.columns:
        observed[f"nulls.{c}"] = nulls.select(c).scalar()
    head = figures(spark, observed)
    types = loaded["food"].groupBy("data_type").count().select(
        F.concat(F.lit("data_type."), F.coalesce(F.col("data_type"), F.lit("NULL"))).alias("check"),
        F.col("count").cast("bigint").alias("observed"),
    )
    return head.unionByName(types)



# ---------------------------------------------------------------- the same checks as DuckDB SQL
# Reference SQL over the raw tables, used by the tests to check the jobs above.

DATA_TYPE_DISTRIBUTION_SQL = WAREHOUSE_SQL + """
SELECT data_type, CAST(count(*) AS BIGINT) AS cnt FROM food_l GROUP BY data_type
"""

DATA_TYPE_SHARE_SQL = WAREHOUSE_SQL + """
SELECT data_type, CAST(count(*) AS BIGINT) AS cnt,
       CAST(round(CAST(count(*) AS DECIMAL(20,0)) * 100 / (SELECT count(*) FROM food_l), 1) AS DECIMAL(5,1)) AS share_pct
FROM food_l GROUP BY data_type
"""

MAX_FACT_ID_SQL = "SELECT CAST(coalesce(max(id), 0) AS BIGINT) AS max_id FROM food_nutrient"

DUPLICATE_FACT_KEYS_SQL = """
SELECT fdc_id, nutrient_id, CAST(count(DISTINCT id) AS BIGINT) AS id_cnt, CAST(count(*) AS BIGINT) AS row_cnt
FROM food_nutrient GROUP BY fdc_id, nutrient_id HAVING count(DISTINCT id) > 1
"""

REPEATED_FACT_IDS_SQL = """
SELECT id, CAST(sum(n) AS BIGINT) AS row_cnt, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM food_nutrient GROUP BY ALL) GROUP BY id HAVING sum(n) > 1
"""

SHARED_FOOD_CODES_SQL = """
SELECT food_code, CAST(count(*) AS BIGINT) AS bridge_rows FROM survey_fndds_food
WHERE food_code IN (SELECT food_code FROM mainfooddesc) GROUP BY food_code
"""

NEW_BRIDGE_CODES_SQL = """
SELECT food_code, CAST(count(DISTINCT fdc_id) AS BIGINT) AS foods FROM survey_fndds_food
WHERE food_code IS NOT NULL AND food_code NOT IN (SELECT food_code FROM mainfooddesc WHERE food_code IS NOT NULL)
GROUP BY food_code
"""

FK_ORPHAN_AUDIT_SQL = """
WITH fn AS (SELECT DISTINCT * FROM food_nutrient)
SELECT
  CAST((SELECT count(*) FROM survey_fndds_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)) AS BIGINT) AS orphan_survey_fndds,
  CAST((SELECT count(*) FROM sr_legacy_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)) AS BIGINT) AS orphan_sr_legacy,
  CAST((SELECT count(*) FROM branded_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)) AS BIGINT) AS orphan_branded,
  CAST((SELECT count(*) FROM fn c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)) AS BIGINT) AS orphan_fn_food,
  CAST((SELECT count(*) FROM fn c WHERE NOT EXISTS (SELECT 1 FROM nutrient p WHERE p.id = c.nutrient_id)) AS BIGINT) AS orphan_fn_nutrient
"""

AMOUNT_SUMMARY_SQL = WAREHOUSE_SQL + f"""
SELECT CAST(count(*) AS BIGINT) AS row_cnt, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_cnt,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_cnt, min(amount) AS min_amount,
       max(amount) AS max_amount, {exact_mean_sql('amount')} AS avg_amount
FROM fact_l
"""

FACT_NULL_PROFILE_SQL = WAREHOUSE_SQL + """
SELECT CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
       CAST(count(*) FILTER (WHERE data_points IS NULL) AS BIGINT) AS null_data_points,
       CAST(count(*) FILTER (WHERE derivation_id IS NULL) AS BIGINT) AS null_derivation_id,
       CAST(count(*) FILTER (WHERE "min" IS NULL) AS BIGINT) AS null_min,
       CAST(count(*) FILTER (WHERE "max" IS NULL) AS BIGINT) AS null_max,
       CAST(count(*) FILTER (WHERE median IS NULL) AS BIGINT) AS null_median,
       CAST(count(*) FILTER (WHERE loq IS NULL) AS BIGINT) AS null_loq,
       CAST(count(*) FILTER (WHERE footnote IS NULL) AS BIGINT) AS null_footnote,
       CAST(count(*) FILTER (WHERE min_year_acquired IS NULL) AS BIGINT) AS null_min_year,
       CAST(count(*) FILTER (WHERE percent_daily_value IS NULL) AS BIGINT) AS null_pct_dv
FROM fact_l
"""

SUBTYPE_CONSISTENCY_SQL = """
WITH f AS (SELECT fdc_id, data_type FROM food WHERE fdc_id <> 0),
t AS (
  SELECT 'survey_fndds_food' AS data_type, fdc_id FROM survey_fndds_food
  UNION ALL SELECT 'sr_legacy_food', fdc_id FROM sr_legacy_food
  UNION ALL SELECT 'branded_food', fdc_id FROM branded_food
),
s AS (
  SELECT n.data_type,
    (SELECT count(*) FROM f WHERE f.data_type = n.data_type) AS food_cnt,
    (SELECT count(*) FROM t WHERE t.data_type = n.data_type) AS subtype_cnt,
    (SELECT count(*) FROM f WHERE f.data_type = n.data_type
       AND NOT EXISTS (SELECT 1 FROM t WHERE t.data_type = n.data_type AND t.fdc_id = f.fdc_id)) AS missing_cnt,
    (SELECT count(*) FROM t WHERE t.data_type = n.data_type
       AND NOT EXISTS (SELECT 1 FROM f WHERE f.data_type = n.data_type AND t.fdc_id = f.fdc_id)) AS extra_cnt
  FROM (VALUES ('survey_fndds_food'), ('sr_legacy_food'), ('branded_food')) AS n(data_type)
)
SELECT data_type, CAST(food_cnt AS BIGINT) AS food_cnt, CAST(subtype_cnt AS BIGINT) AS subtype_cnt,
       CAST(missing_cnt AS BIGINT) AS missing_cnt, CAST(extra_cnt AS BIGINT) AS extra_cnt,
       food_cnt = subtype_cnt AND missing_cnt = 0 AND extra_cnt = 0 AS passed
FROM s
"""

UNMATCHED_BY_NUTRIENT_SQL = WAREHOUSE_SQL + """
SELECT 'No matching food_code in survey_fndds_food (version mismatch)' AS unmatch_reason, nutrient_code,
       CAST(count(*) AS BIGINT) AS row_cnt, CAST(count(*) FILTER (WHERE nutrient_value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE nutrient_value = 0) AS BIGINT) AS zero_values
FROM audit GROUP BY nutrient_code
"""

UNMATCHED_CODE_PREFIXES_SQL = WAREHOUSE_SQL + """
SELECT substr(CAST(food_code AS VARCHAR), 1, 2) AS code_prefix, CAST(count(DISTINCT food_code) AS BIGINT) AS codes,
       CAST(count(DISTINCT nutrient_code) AS BIGINT) AS nutrients, CAST(count(*) AS BIGINT) AS row_cnt,
       count(*) = count(DISTINCT food_code) * count(DISTINCT nutrient_code) AS full_grid
FROM audit GROUP BY 1
"""

RETIRED_FOOD_CODES_SQL = WAREHOUSE_SQL + """
SELECT d.food_code, d.main_food_description,
       CAST((SELECT count(*) FROM vals v WHERE v.food_code = d.food_code) AS BIGINT) AS value_rows
FROM dict_s d WHERE NOT EXISTS (SELECT 1 FROM survey_fndds_food b WHERE b.food_code = d.food_code)
"""

DUPLICATE_FLAVVAL_PAIRS_SQL = WAREHOUSE_SQL + """
SELECT food_code, nutrient_code, CAST(count(*) AS BIGINT) AS row_cnt,
       CAST(count(DISTINCT nutrient_value) AS BIGINT) AS distinct_values
FROM vals GROUP BY food_code, nutrient_code HAVING count(*) > 1
"""

TOTAL_EQUALS_COMPONENTS_SQL = WAREHOUSE_SQL + """
, r AS (
  SELECT a.fdc_id, a.amount, d.flavonoid_class IS NULL AS is_total
  FROM appended a JOIN desc_s d ON d.nutrient_code = a.nutrient_id
)
SELECT fdc_id, CAST(sum(amount) FILTER (WHERE is_total) AS DECIMAL(24,4)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_total), 0) AS DECIMAL(24,4)) AS component_sum,
       coalesce(sum(amount) FILTER (WHERE is_total) = coalesce(sum(amount) FILTER (WHERE NOT is_total), 0), false) AS passed
FROM r GROUP BY fdc_id HAVING count(*) FILTER (WHERE is_total) > 0
"""

STAGING_CROSS_CHECKS_SQL = WAREHOUSE_SQL + """
SELECT * FROM (VALUES
  ('value_rows', (SELECT count(*) FROM vals)),
  ('dimension_conflicts', (SELECT count(*) FROM desc_s WHERE nutrient_code IN (SELECT id FROM nutrient_l))),
  ('matched_rows', (SELECT count(*) FROM vals WHERE food_code IN (SELECT food_code FROM survey_fndds_food))),
  ('unmatched_rows', (SELECT count(*) FROM vals v WHERE NOT EXISTS (SELECT 1 FROM survey_fndds_food b WHERE b.food_code = v.food_code))),
  ('value_codes', (SELECT count(DISTINCT food_code) FROM vals)),
  ('dictionary_codes', (SELECT count(DISTINCT food_code) FROM dict_s)),
  ('undefined_codes', (SELECT count(DISTINCT food_code) FROM vals WHERE food_code NOT IN (SELECT food_code FROM dict_s WHERE food_code IS NOT NULL))),
  ('codes_in_bridge', (SELECT count(DISTINCT food_code) FROM dict_s WHERE food_code IN (SELECT food_code FROM survey_fndds_food))),
  ('duplicate_pairs', (SELECT count(*) FROM (SELECT 1 FROM vals GROUP BY food_code, nutrient_code HAVING count(*) > 1)))
) AS t("check", observed)
"""


def _column_profile_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f'CAST("{c}" AS VARCHAR)'
        blank = f"({v} IS NULL OR {v} = '')"
        numeric = f"(NOT {blank} AND regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?'))"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS blank_cnt, "
            f"CAST(coalesce(max(length({v})), 0) AS INTEGER) AS max_length, "
            f"CAST(count(*) FILTER (WHERE {numeric}) AS BIGINT) AS numeric_cnt, "
            f"CAST(count(*) FILTER (WHERE NOT {blank} AND NOT {numeric}) AS BIGINT) AS other_cnt, "
            f"min(CASE WHEN {numeric} THEN CAST({v} AS DOUBLE) END) AS min_numeric, "
            f"max(CASE WHEN {numeric} THEN CAST({v} AS DOUBLE) END) AS max_numeric FROM branded_food"
        )
    return "\nUNION ALL\n".join(parts)


def _branded_columns() -> list[str]:
    from keybridge.plans.food_specs import BRANDED_FOOD

    return BRANDED_FOOD.names


COLUMN_PROFILE_SQL = _column_profile_sql(_branded_columns())


def _date_audit_sql(col: str) -> str:
    v = f"nullif({col}, '')"
    iso = f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)"
    other = (
        f"((regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({v}, '%m/%d/%Y') IS NOT NULL)"
        f" OR (regexp_full_match({v}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') AND try_strptime({v}, '%Y/%m/%d') IS NOT NULL)"
        f" OR (regexp_full_match({v}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND try_strptime({v}, '%d-%b-%Y') IS NOT NULL))"
    )
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) FILTER (WHERE {v} IS NULL) AS BIGINT) AS blank_cnt, "
        f"CAST(count(*) FILTER (WHERE coalesce({iso}, false)) AS BIGINT) AS iso_cnt, "
        f"CAST(count(*) FILTER (WHERE NOT coalesce({iso}, false) AND coalesce({other}, false)) AS BIGINT) AS other_format_cnt, "
        f"CAST(count(*) FILTER (WHERE {v} IS NOT NULL AND NOT coalesce({iso}, false) AND NOT coalesce({other}, false)) AS BIGINT)"
        " AS failed_cnt FROM branded_food"
    )


BRANDED_DATE_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    _date_audit_sql(c) for c in ("modified_date", "available_date", "discontinued_date")
)

DESCRIPTION_COLLATION_GROUPS_SQL = WAREHOUSE_SQL + """
, k AS (SELECT description, rtrim(strip_accents(lower(description)), ' ') AS key FROM food_l WHERE description IS NOT NULL)
SELECT min(description) AS representative, CAST(count(DISTINCT description) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS foods
FROM k GROUP BY key HAVING count(DISTINCT description) >= 2
"""

RECOVERY_ANALYSIS_SQL = WAREHOUSE_SQL + """
, codes AS (
  SELECT DISTINCT a.food_code, d.main_food_description FROM audit a LEFT JOIN dict_s d ON d.food_code = a.food_code
  WHERE a.food_code IS NOT NULL
),
foods AS (
  SELECT rtrim(strip_accents(lower(description)), ' ') AS eq, lower(trim(description)) AS norm
  FROM food_l WHERE description IS NOT NULL
),
rec AS (
  SELECT 'equal_text' AS strategy, count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM foods WHERE foods.eq = rtrim(strip_accents(lower(codes.main_food_description)), ' '))) AS recovered
  FROM codes
  UNION ALL
  SELECT 'normalized_text', count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM foods WHERE foods.norm = lower(trim(codes.main_food_description))))
  FROM codes
)
SELECT strategy, CAST(recovered AS BIGINT) AS recovered, CAST((SELECT count(*) FROM codes) AS BIGINT) AS total,
       CAST(round(CAST(recovered AS DECIMAL(20,0)) * 100 / nullif((SELECT count(*) FROM codes), 0), 2) AS DECIMAL(5,2)) AS pct
FROM rec
"""

FK_ORPHAN_ROWS_SQL = """
WITH fn AS (SELECT DISTINCT * FROM food_nutrient)
SELECT 'survey_fndds_food.fdc_id' AS fk, fdc_id AS child_key, fdc_id AS missing_key FROM survey_fndds_food c
WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)
UNION ALL
SELECT 'sr_legacy_food.fdc_id', fdc_id, fdc_id FROM sr_legacy_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)
UNION ALL
SELECT 'branded_food.fdc_id', fdc_id, fdc_id FROM branded_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)
UNION ALL
SELECT 'food_nutrient.fdc_id', id, fdc_id FROM fn c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id)
UNION ALL
SELECT 'food_nutrient.nutrient_id', id, nutrient_id FROM fn c WHERE NOT EXISTS (SELECT 1 FROM nutrient p WHERE p.id = c.nutrient_id)
"""


def _conform_rejects_sql() -> str:
    from keybridge.plans.food_specs import BRANDED_FOOD

    iso = "(regexp_full_match(coalesce(publication_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(publication_date, '%Y-%m-%d') IS NOT NULL)"
    food_rules = [
        "CASE WHEN nullif(data_type, '') IS NULL THEN 'data_type null' END",
        "CASE WHEN nullif(publication_date, '') IS NULL THEN 'publication_date null' END",
        f"CASE WHEN nullif(publication_date, '') IS NOT NULL AND NOT {iso} THEN 'publication_date invalid' END",
        "CASE WHEN length(nullif(data_type, '')) > 40 THEN 'data_type too long' END",
        "CASE WHEN length(nullif(description, '')) > 500 THEN 'description too long' END",
        "CASE WHEN length(nullif(food_category_id, '')) > 80 THEN 'food_category_id too long' END",
    ]
    branded_rules = [
        f"CASE WHEN length(nullif({c.name}, '')) > {c.width} THEN '{c.name} too long' END"
        for c in BRANDED_FOOD.columns if c.width is not None
    ]
    return f"""
SELECT * FROM (
  SELECT 'food' AS table_name, fdc_id, concat_ws('; ', {', '.join(food_rules)}) AS reasons FROM food WHERE fdc_id <> 0
  UNION ALL
  SELECT 'branded_food', fdc_id, concat_ws('; ', {', '.join(branded_rules)}) FROM branded_food
) WHERE reasons <> ''
"""


CONFORM_REJECTS_SQL = _conform_rejects_sql()

DIMENSION_EXTENSION_CHECKS_SQL = WAREHOUSE_SQL + """
, o AS (
  SELECT (SELECT count(*) FROM nutrient_l) AS size_before,
         (SELECT count(*) FROM nutrient_l WHERE is_flavonoid = 1) AS flagged_before,
         (SELECT count(*) FROM desc_s WHERE nutrient_code IN (SELECT id FROM nutrient_l)) AS key_conflicts,
         (SELECT count(*) FROM dim) AS size_after,
         (SELECT count(*) FROM dim WHERE is_flavonoid = 1) AS flagged_after,
         (SELECT count(DISTINCT flavonoid_class) FROM dim) AS distinct_classes,
         (SELECT count(*) FROM desc_s WHERE nutrient_code IN (SELECT id FROM dim)) AS staged_found,
         (SELECT count(*) FROM desc_s WHERE nutrient_code NOT IN (SELECT id FROM dim WHERE id IS NOT NULL)) AS staged_missing,
         (SELECT count(*) FROM desc_s) AS staged,
         (SELECT count(DISTINCT flavonoid_class) FROM desc_s) AS staged_classes
  FROM (SELECT 1)
),
c AS (
  SELECT * FROM (VALUES
    (1, 'size_before', (SELECT size_before FROM o), NULL),
    (2, 'flagged_before', (SELECT flagged_before FROM o), 0),
    (3, 'key_conflicts', (SELECT key_conflicts FROM o), 0),
    (4, 'size_after', (SELECT size_after FROM o), (SELECT size_before + staged FROM o)),
    (5, 'flagged_after', (SELECT flagged_after FROM o), (SELECT staged FROM o)),
    (6, 'distinct_classes', (SELECT distinct_classes FROM o), (SELECT staged_classes FROM o)),
    (7, 'staged_found', (SELECT staged_found FROM o), (SELECT staged FROM o)),
    (8, 'staged_missing', (SELECT staged_missing FROM o), 0)
  ) AS t(n, "check", observed, expected)
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN expected IS NULL THEN NULL ELSE coalesce(observed = expected, false) END AS passed
FROM c
"""

PRE_INSERT_CHECKS_SQL = WAREHOUSE_SQL + """
, o AS (
  SELECT (SELECT count(*) FROM appended) AS rows_to_insert,
         (SELECT count(*) FROM appended a WHERE EXISTS (
            SELECT 1 FROM fact_l f WHERE f.fdc_id = a.fdc_id AND f.nutrient_id = a.nutrient_id)) AS pairs_in_fact,
         (SELECT count(*) FROM appended a WHERE NOT EXISTS (SELECT 1 FROM food_l f WHERE f.fdc_id = a.fdc_id)) AS missing_food,
         (SELECT count(*) FROM appended a WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.id = a.nutrient_id)) AS missing_nutrient,
         (SELECT count(*) FROM vals WHERE nutrient_value IS NOT NULL AND TRY_CAST(nutrient_value AS DECIMAL(14,4)) IS NULL) AS value_overflow,
         (SELECT count(*) FROM appended WHERE amount IS NULL) AS null_values,
         (SELECT count(*) FROM (SELECT 1 FROM vals GROUP BY food_code, nutrient_code HAVING count(*) > 1)) AS staged_duplicate_pairs,
         (SELECT count(*) FROM (SELECT 1 FROM bridge_l WHERE food_code IS NOT NULL GROUP BY food_code HAVING count(*) > 1)) AS fanout_codes,
         (SELECT count(*) FROM fact_l) AS fact_rows_before
  FROM (SELECT 1)
),
c AS (
  SELECT * FROM (VALUES
    ('rows_to_insert', (SELECT rows_to_insert FROM o), NULL),
    ('pairs_in_fact', (SELECT pairs_in_fact FROM o), 0),
    ('missing_food', (SELECT missing_food FROM o), 0),
    ('missing_nutrient', (SELECT missing_nutrient FROM o), 0),
    ('value_overflow', (SELECT value_overflow FROM o), 0),
    ('null_values', (SELECT null_values FROM o), NULL),
    ('staged_duplicate_pairs', (SELECT staged_duplicate_pairs FROM o), 0),
    ('fanout_codes', (SELECT fanout_codes FROM o), 0),
    ('fact_rows_before', (SELECT fact_rows_before FROM o), NULL)
  ) AS t("check", observed, expected)
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN expected IS NULL THEN NULL ELSE coalesce(observed = expected, false) END AS passed
FROM c
"""

CONSERVATION_CHECK_SQL = WAREHOUSE_SQL + """
, o AS (
  SELECT (SELECT count(*) FROM vals) AS staged,
         (SELECT count(*) FROM fact_all f JOIN dim d ON d.id = f.nutrient_id WHERE d.is_flavonoid = 1) AS matched,
         (SELECT count(*) FROM audit) AS unmatched
  FROM (SELECT 1)
),
c AS (
  SELECT * FROM (VALUES
    ('staged', (SELECT staged FROM o), NULL),
    ('matched', (SELECT matched FROM o), NULL),
    ('unmatched', (SELECT unmatched FROM o), NULL),
    ('audit_before', 0, 0),
    ('balance', (SELECT matched + unmatched FROM o), (SELECT staged FROM o)),
    ('anti_join_agree', 1, 1)
  ) AS t("check", observed, expected)
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN expected IS NULL THEN NULL ELSE coalesce(observed = expected, false) END AS passed
FROM c
"""

RECOVERY_CANDIDATES_SQL = WAREHOUSE_SQL + """
, codes AS (
  SELECT DISTINCT a.food_code, d.main_food_description FROM audit a JOIN dict_s d ON d.food_code = a.food_code
  WHERE a.food_code IS NOT NULL AND d.main_food_description IS NOT NULL
)
SELECT c.food_code, f.fdc_id, c.main_food_description, f.description,
       CASE WHEN rtrim(strip_accents(lower(c.main_food_description)), ' ') = rtrim(strip_accents(lower(f.description)), ' ')
            THEN 'equal_text' ELSE 'normalized_text' END AS strategy
FROM codes c JOIN food_l f ON lower(trim(f.description)) = lower(trim(c.main_food_description))
"""

DISTINCT_VALUE_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT * FROM (VALUES
  ('food', 'data_type', (SELECT count(DISTINCT nullif(data_type, '')) FROM food)),
  ('food', 'food_category_id', (SELECT count(DISTINCT nullif(food_category_id, '')) FROM food)),
  ('food_nutrient', 'fdc_id', (SELECT count(DISTINCT fdc_id) FROM food_nutrient)),
  ('food_nutrient', 'nutrient_id', (SELECT count(DISTINCT nutrient_id) FROM food_nutrient)),
  ('survey_fndds_food', 'food_code', (SELECT count(DISTINCT food_code) FROM survey_fndds_food)),
  ('flavval', 'food_code', (SELECT count(DISTINCT food_code) FROM flavval)),
  ('branded_food', 'brand_owner', (SELECT count(DISTINCT nullif(brand_owner, '')) FROM branded_food)),
  ('flavdesc', 'flavonoid_class', (SELECT count(DISTINCT flavonoid_class) FROM desc_s))
) AS t(table_name, column_name, distinct_cnt)
"""

RECONCILE_ROW_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected, observed = expected AS passed
FROM (VALUES
  ('food', (SELECT count(*) FROM food_l), (SELECT count(*) FROM (SELECT DISTINCT * FROM food WHERE fdc_id IS DISTINCT FROM 0))),
  ('nutrient', (SELECT count(*) FROM nutrient_l), (SELECT count(*) FROM (SELECT DISTINCT * FROM nutrient))),
  ('survey_fndds_food', (SELECT count(*) FROM bridge_l), (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_fndds_food))),
  ('sr_legacy_food', (SELECT count(*) FROM sr_legacy_food WHERE fdc_id IS NOT NULL AND ndb_number IS NOT NULL),
                     (SELECT count(*) FROM (SELECT DISTINCT * FROM sr_legacy_food))),
  ('branded_food', (SELECT count(*) FROM branded_l), (SELECT count(*) FROM (SELECT DISTINCT * FROM branded_food))),
  ('food_nutrient', (SELECT count(*) FROM fact_l), (SELECT count(*) FROM (SELECT DISTINCT * FROM food_nutrient)))
) AS t("check", observed, expected)
"""

UNMATCHED_TOP_FOOD_CODES_SQL = WAREHOUSE_SQL + """
, per AS (SELECT food_code, count(*) AS row_cnt FROM audit GROUP BY food_code),
top AS (SELECT food_code, row_cnt, row_number() OVER (ORDER BY row_cnt DESC, food_code) AS position FROM per)
SELECT CAST(position AS INTEGER) AS position, t.food_code, d.main_food_description, CAST(t.row_cnt AS BIGINT) AS row_cnt
FROM top t LEFT JOIN dict_s d ON d.food_code = t.food_code
WHERE position <= 10
"""

POST_INSERT_CHECKS_SQL = WAREHOUSE_SQL + f"""
, base AS (SELECT coalesce(max(id), 0) AS offset_id FROM fact_l),
s AS (
  SELECT count(*) AS n, count(DISTINCT fdc_id) AS foods, count(DISTINCT nutrient_id) AS nutrients,
         count(*) FILTER (WHERE amount IS NULL) AS null_amount, min(amount) AS min_amount, max(amount) AS max_amount,
         {exact_mean_sql('amount')} AS avg_amount,
         count(*) FILTER (WHERE fdc_id NOT IN (SELECT fdc_id FROM food_l) OR fdc_id IS NULL) AS orphan_food,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.id = appended.nutrient_id)) AS orphan_nutrient,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim d WHERE d.id = appended.nutrient_id AND d.is_flavonoid = 0))
           AS unflagged
  FROM appended
),
d AS (SELECT count(*) AS duplicate_pairs FROM (SELECT 1 FROM appended GROUP BY fdc_id, nutrient_id HAVING count(*) > 1)),
c AS (
  SELECT * FROM (VALUES
    ('row_delta', (SELECT n FROM s), (SELECT n FROM s)),
    ('min_new_id', (SELECT CASE WHEN n > 0 THEN offset_id + 1 END FROM s, base), (SELECT offset_id + 1 FROM base)),
    ('max_new_id', (SELECT CASE WHEN n > 0 THEN offset_id + n END FROM s, base), (SELECT offset_id + n FROM s, base)),
    ('distinct_foods', (SELECT foods FROM s), NULL),
    ('distinct_nutrients', (SELECT nutrients FROM s), NULL),
    ('null_amount', (SELECT null_amount FROM s), NULL),
    ('min_amount', (SELECT min_amount FROM s), NULL),
    ('max_amount', (SELECT max_amount FROM s), NULL),
    ('avg_amount', (SELECT avg_amount FROM s), NULL),
    ('orphan_food', (SELECT orphan_food FROM s), 0),
    ('orphan_nutrient', (SELECT orphan_nutrient FROM s), 0),
    ('unflagged', (SELECT unflagged FROM s), 0),
    ('duplicate_pairs', (SELECT duplicate_pairs FROM d), 0)
  ) AS t("check", observed, expected)
)
SELECT "check", CAST(observed AS DECIMAL(38,4)) AS observed, CAST(expected AS DECIMAL(38,4)) AS expected,
       CASE WHEN expected IS NULL THEN NULL ELSE coalesce(observed = expected, false) END AS passed
FROM c
"""

CORE_LOAD_VERIFICATION_SQL = WAREHOUSE_SQL + """
, fn AS (SELECT DISTINCT * FROM food_nutrient)
SELECT "check", CAST(observed AS BIGINT) AS observed FROM (VALUES
  ('rows.food', (SELECT count(*) FROM food_l)),
  ('rows.nutrient', (SELECT count(*) FROM nutrient_l)),
  ('rows.survey_fndds_food', (SELECT count(*) FROM bridge_l)),
  ('rows.sr_legacy_food', (SELECT count(*) FROM sr_legacy_food WHERE fdc_id IS NOT NULL AND ndb_number IS NOT NULL)),
  ('rows.branded_food', (SELECT count(*) FROM branded_l)),
  ('rows.food_nutrient', (SELECT count(*) FROM fact_l)),
  ('orphans.orphan_survey_fndds', (SELECT count(*) FROM survey_fndds_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id))),
  ('orphans.orphan_sr_legacy', (SELECT count(*) FROM sr_legacy_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id))),
  ('orphans.orphan_branded', (SELECT count(*) FROM branded_food c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id))),
  ('orphans.orphan_fn_food', (SELECT count(*) FROM fn c WHERE NOT EXISTS (SELECT 1 FROM food p WHERE p.fdc_id = c.fdc_id))),
  ('orphans.orphan_fn_nutrient', (SELECT count(*) FROM fn c WHERE NOT EXISTS (SELECT 1 FROM nutrient p WHERE p.id = c.nutrient_id))),
  ('nulls.null_amount', (SELECT count(*) FROM fact_l WHERE amount IS NULL)),
  ('nulls.null_data_points', (SELECT count(*) FROM fact_l WHERE data_points IS NULL)),
  ('nulls.null_derivation_id', (SELECT count(*) FROM fact_l WHERE derivation_id IS NULL)),
  ('nulls.null_min', (SELECT count(*) FROM fact_l WHERE "min" IS NULL)),
  ('nulls.null_max', (SELECT count(*) FROM fact_l WHERE "max" IS NULL)),
  ('nulls.null_median', (SELECT count(*) FROM fact_l WHERE median IS NULL)),
  ('nulls.null_loq', (SELECT count(*) FROM fact_l WHERE loq IS NULL)),
  ('nulls.null_footnote', (SELECT count(*) FROM fact_l WHERE footnote IS NULL)),
  ('nulls.null_min_year', (SELECT count(*) FROM fact_l WHERE min_year_acquired IS NULL)),
  ('nulls.null_pct_dv', (SELECT count(*) FROM fact_l WHERE percent_daily_value IS NULL))
) AS t("check", observed)
UNION ALL
SELECT 'data_type.' || coalesce(data_type, 'NULL'), CAST(count(*) AS BIGINT) FROM food_l GROUP BY data_type
"""

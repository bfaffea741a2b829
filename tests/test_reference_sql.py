"""Jobs compared with reference SQL run by DuckDB over the same raw tables."""

import duckdb
import pytest

from keybridge.plans import jobs, quality, reports, runs

TABLES = ("food", "nutrient", "survey_fndds_food", "sr_legacy_food", "branded_food", "food_nutrient",
          "flavdesc", "mainfooddesc", "flavval")

CASES = {
    "data_type_distribution": quality.DATA_TYPE_DISTRIBUTION_SQL,
    "data_type_share": quality.DATA_TYPE_SHARE_SQL,
    "max_fact_id": quality.MAX_FACT_ID_SQL,
    "duplicate_fact_keys": quality.DUPLICATE_FACT_KEYS_SQL,
    "repeated_fact_ids": quality.REPEATED_FACT_IDS_SQL,
    "shared_food_codes": quality.SHARED_FOOD_CODES_SQL,
    "new_bridge_codes": quality.NEW_BRIDGE_CODES_SQL,
    "fk_orphan_audit": quality.FK_ORPHAN_AUDIT_SQL,
    "amount_summary": quality.AMOUNT_SUMMARY_SQL,
    "fact_null_profile": quality.FACT_NULL_PROFILE_SQL,
    "subtype_consistency": quality.SUBTYPE_CONSISTENCY_SQL,
    "unmatched_by_nutrient": quality.UNMATCHED_BY_NUTRIENT_SQL,
    "unmatched_code_prefixes": quality.UNMATCHED_CODE_PREFIXES_SQL,
    "retired_food_codes": quality.RETIRED_FOOD_CODES_SQL,
    "duplicate_flavval_pairs": quality.DUPLICATE_FLAVVAL_PAIRS_SQL,
    "total_equals_components": quality.TOTAL_EQUALS_COMPONENTS_SQL,
    "staging_cross_checks": quality.STAGING_CROSS_CHECKS_SQL,
    "column_profile": quality.COLUMN_PROFILE_SQL,
    "branded_date_parse_audit": quality.BRANDED_DATE_PARSE_AUDIT_SQL,
    "description_collation_groups": quality.DESCRIPTION_COLLATION_GROUPS_SQL,
    "recovery_analysis": quality.RECOVERY_ANALYSIS_SQL,
    "food_top_nutrients": reports.FOOD_TOP_NUTRIENTS_SQL,
    "food_flavonoids": reports.FOOD_FLAVONOIDS_SQL,
    "food_full_profile": reports.FOOD_FULL_PROFILE_SQL,
    "fk_orphan_rows": quality.FK_ORPHAN_ROWS_SQL,
    "conform_rejects": quality.CONFORM_REJECTS_SQL,
    "dimension_extension_checks": quality.DIMENSION_EXTENSION_CHECKS_SQL,
    "pre_insert_checks": quality.PRE_INSERT_CHECKS_SQL,
    "conservation_check": quality.CONSERVATION_CHECK_SQL,
    "recovery_candidates": quality.RECOVERY_CANDIDATES_SQL,
    "cascade_delete_foods": runs.CASCADE_DELETE_FOODS_SQL,
    "extend_nutrient_dimension": runs.EXTEND_NUTRIENT_DIMENSION_SQL,
    "distinct_value_counts": quality.DISTINCT_VALUE_COUNTS_SQL,
    "reconcile_row_counts": quality.RECONCILE_ROW_COUNTS_SQL,
    "unmatched_top_food_codes": quality.UNMATCHED_TOP_FOOD_CODES_SQL,
    "post_insert_checks": quality.POST_INSERT_CHECKS_SQL,
    "core_load_verification": quality.CORE_LOAD_VERIFICATION_SQL,
    "run_full_integration": reports.RUN_FULL_INTEGRATION_SQL,
    "match_rate": reports.MATCH_RATE_SQL,
    "class_statistics": reports.CLASS_STATISTICS_SQL,
    "food_summary": reports.FOOD_SUMMARY_SQL,
    "top_foods_per_nutrient": reports.TOP_FOODS_PER_NUTRIENT_SQL,
    "top_foods_by_nutrient": reports.TOP_FOODS_BY_NUTRIENT_SQL,
    "nutrient_amount_stats": reports.NUTRIENT_AMOUNT_STATS_SQL,
    "table_row_counts": reports.TABLE_ROW_COUNTS_SQL,
    "class_representative_foods": reports.CLASS_REPRESENTATIVE_FOODS_SQL,
    "branded_serving_amounts": reports.BRANDED_SERVING_AMOUNTS_SQL,
}


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(rows):
    return sorted(repr(tuple(r)) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, folder)
    rel = duck(folder).execute(CASES[name])
    want = rel.fetchall()
    assert [d[0] for d in rel.description] == got.columns
    assert canon(got.collect()) == canon(want)

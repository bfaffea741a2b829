"""Id-numbering jobs checked against a plain-Python computation over the same files."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from keybridge.plans import jobs
from keybridge.plans.warehouse import Warehouse

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _rows(path):
    return pq.read_table(path).to_pylist()


def _staged(folder):
    """Workbook measurement rows in file order, empty rows dropped, numbered from 1."""
    out = []
    for r in _rows(f"{folder}/flavval.parquet"):
        if all(v is None for v in r.values()):
            continue
        v = r["nutrient_value"]
        value = None if v is None else Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        out.append({"id": len(out) + 1, "food_code": r["food_code"], "nutrient_code": r["nutrient_code"], "value": value})
    return out


def _bridge(folder):
    keep = []
    for r in _rows(f"{folder}/survey_fndds_food.parquet"):
        if None in (r["fdc_id"], r["food_code"], r["wweia_category_code"]):
            continue
        if not all(r[c] and ISO.match(r[c]) for c in ("start_date", "end_date")):
            continue
        keep.append(r)
    return keep


def _parses(text, kind):
    if text is None or text == "":
        return True
    try:
        if kind == "int":
            int(text)
        else:
            Decimal(text)
        return True
    except (ValueError, InvalidOperation):
        return False


def _offset(folder):
    kinds = {"data_points": "int", "derivation_id": "int", "min_year_acquired": "int", "amount": "dec", "min": "dec",
             "max": "dec", "median": "dec", "loq": "dec", "percent_daily_value": "dec"}
    ids = [r["id"] for r in _rows(f"{folder}/food_nutrient.parquet")
           if r["id"] is not None and r["fdc_id"] is not None and r["nutrient_id"] is not None
           and all(_parses(r[c], k) for c, k in kinds.items())]
    return max(ids, default=0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_and_staging_ids_match_a_plain_computation(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    staged, bridge = _staged(folder), _bridge(folder)
    codes = {b["food_code"] for b in bridge}
    audit = [s for s in staged if s["food_code"] not in codes]
    expected = [(i + 1, s["food_code"], s["nutrient_code"], s["value"]) for i, s in enumerate(audit)]
    got = sorted(tuple(r) for r in jobs.quarantine_unmatched_flavonoids(spark, folder)
                 .select("id", "food_code", "nutrient_code", "nutrient_value").collect())
    assert got == expected
    w = Warehouse(spark, folder)
    staged_got = sorted(tuple(r) for r in w.tmp_flavval.select("id", "food_code", "nutrient_code", "nutrient_value").collect())
    assert staged_got == [(s["id"], s["food_code"], s["nutrient_code"], s["value"]) for s in staged]

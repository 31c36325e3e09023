"""One star over both feeds: repeats, disagreeing rows and missing parents. All rows are made up."""

import datetime

from starforge.plans.conformed import facts, inspections, long_rows, refresh_conformed_star
from starforge.plans.long_star import SILVER_LONG_COLUMNS, long_dim_restaurant

DAY, LATER = datetime.date(2024, 5, 6), datetime.date(2024, 5, 7)
EARLY, LATE = datetime.datetime(2024, 6, 1), datetime.datetime(2024, 7, 1)
TYPES = {
    "inspection_id": "long", "inspection_date": "date", "load_dt": "timestamp", "violation_score_chicago": "int",
    "inspection_score": "int", "latitude": "double", "longitude": "double",
}
LONG = {"inspection_id": 1, "dba_name": "Café", "license": "7", "address": "1 Main", "zip": "60601",
        "inspection_date": DAY, "inspection_type": "Canvass", "load_dt": EARLY}
WIDE = {"restaurant_name": "Grill", "zip": "75201", "inspection_date": DAY, "inspection_type": "Routine",
        "inspection_score": 90, "load_dt": EARLY}


def table(spark, columns, rows):
    schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema)


def test_restaurants_are_matched_after_rows_are_merged(spark):
    ls = table(spark, SILVER_LONG_COLUMNS, [
        LONG | {"violation_code": code, "dba_name": name} for code in "345" for name in ("Café", "Cafe")
    ])
    merged = inspections(long_rows(ls))
    row = merged.first()
    assert merged.count() == 1 and len(row.restaurant_keys) == 2 and sorted(row.violations) == ["3", "4", "5"]
    # Only one of the two names has an entity; the inspection is kept once all the same.
    ids = spark.createDataFrame(
        [("long", bytes(row.restaurant_keys[0]), bytes(32))], "feed string, restaurant_key binary, restaurant_id binary"
    )
    fact = facts(merged, ids).collect()
    assert [(r.restaurant_id, r.violations) for r in fact] == [("0" * 64, 3)]

"""Sales checks against rows written out by hand."""

from spokehouse.plans.checks import raw_due_date_violations, sales_consistency_violations
from spokehouse.plans.trends import percent_text


def test_due_dates_outside_the_plausible_range(spark):
    dates = [20240105, 0, -3, 2024010, 20510101, 18991231, 19000101, 20500101, None]
    rows = spark.createDataFrame([(d,) for d in dates], "sls_due_dt int")
    found = [r[0] for r in raw_due_date_violations(rows).collect()]
    assert sorted(found, key=str) == sorted([None, -3, 2024010, 20510101, 18991231], key=str)


def test_inconsistent_sales_are_listed_once(spark):
    rows = spark.createDataFrame([(10, 2, 5), (11, 2, 5), (11, 2, 5), (None, 1, 4), (4, None, 4), (4, 1, None), (0, 0, 7), (-4, 1, -4)],
                                 "sls_sales long, sls_quantity int, sls_price long")
    assert [tuple(r) for r in sales_consistency_violations(rows).collect()] == [
        (None, 1, 4), (-4, 1, -4), (0, 0, 7), (4, None, 4), (4, 1, None), (11, 2, 5)]


def test_share_of_missing_totals(spark):
    rows = spark.createDataFrame([(1, 3, "33.33%"), (3, 6, "50%"), (None, 5, "%"), (None, None, "%"), (0, 0, None), (-1, 3, "-33.33%")],
                                 "part long, whole long, text string")
    assert rows.where(~percent_text("part", "whole").eqNullSafe(rows.text)).count() == 0

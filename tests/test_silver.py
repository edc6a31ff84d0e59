"""Silver table transforms on hand-built bronze rows, including odd rows."""

# Every customer, product and order row below is made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from spokehouse.operators.periods import close_validity_ranges
from spokehouse.plans import silver as S
from spokehouse.schemas import RAW_SCHEMAS

from run_instant import AS_OF


def bronze(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


# (raw sales, quantity, raw price) -> (silver sales, silver price)
REPAIRS = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)), ((20, 2, None), (20, 10)),
    ((25, 2, None), (25, 12)), ((30, 2, -10), (20, 15)), ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)), ((None, 2, None), (None, None)), ((-7, 2, None), (None, -3)),
    ((20, 0, None), (20, None)), ((20, 0, 10), (0, 10)), ((20, None, 10), (20, 10)),
]


def test_sales_and_price_repair_read_raw_values(spark):
    rows = [("SO1", "P", 1, 20240101, 20240102, 20240103, s, q, p) for (s, q, p), _ in REPAIRS]
    out = S.crm_sales_details(bronze(spark, "crm_sales_details", rows), AS_OF).collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == [want for _, want in REPAIRS]
    assert all(r.dwh_create_date == AS_OF for r in out)


def test_sales_amounts_are_64_bit(spark):
    rows = [("SO1", "P", 1, 20240101, None, None, None, 2_000_000_000, 2_000_000_000)]
    out = S.crm_sales_details(bronze(spark, "crm_sales_details", rows), AS_OF).first()
    assert out.sls_sales == 4 * 10 ** 18


def test_customers_keep_newest_row_as_text(spark):
    rows = [
        (1, "CU1", " Old", "A", "S", "F", "2024-01-01"),
        (1, "CU1", "New ", "A", "m ", "M", "2024-3-01"),     # sorts after 2024-12-31 as text
        (1, "CU1", "Mid", "A", "S", "F", "2024-12-31"),
        (1, "CU1", "Nul", "A", "S", "F", None),
        (None, "CU2", "Gone", "B", "S", "F", "2025-01-01"),
        (2, " CU2", "Tie", "B", None, "Female", "2024-01-01"),
        (2, " CU2", "Tie", "A", None, "Female", "2024-01-01"),
        (3, "CU3", "Only", "C", "S", "F", None),
    ]
    out = {r.cst_id: r for r in
           S.crm_cust_info(bronze(spark, "crm_cust_info", rows), AS_OF).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].cst_firstname, out[1].cst_marital_status, out[1].cst_gndr) == \
        ("New", "Married", "Male")
    assert (out[2].cst_key, out[2].cst_lastname, out[2].cst_marital_status, out[2].cst_gndr) == \
        (" CU2", "A", "n/a", "n/a")
    assert out[3].cst_create_date is None


def test_product_validity_ranges_use_raw_key_and_ignore_source_ends(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-X1", "Bike", None, "s ", ts(2011, 7, 1), ts(1990, 1, 1)),
        (2, "AB-CD-X1", "Bike", -5, "T", ts(2012, 3, 1, 8, 30), None),
        (3, "EF-GH-X1", "Other", 7, None, ts(2011, 7, 1), None),      # same number, other key
        (4, "EF-GH-X1", "Other", 8, "M", ts(2011, 7, 1), None),       # tied start
    ]
    out = {r.prd_id: r for r in
           S.crm_prd_info(bronze(spark, "crm_prd_info", rows), AS_OF).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == \
        ("AB_CD", "X1", 0, "other Sales")
    assert out[1].prd_end_dt == dt.date(2012, 2, 29)
    assert out[2].prd_end_dt is None and out[2].prd_start_dt == dt.date(2012, 3, 1)
    assert out[2].prd_cost == -5
    assert out[3].prd_end_dt == dt.date(2011, 6, 30)          # end before start: flagged later
    assert out[4].prd_end_dt is None


def test_erp_demographics(spark):
    ts = dt.datetime
    rows = [("NASAW1", ts(2999, 1, 1), "F"), ("AW1", ts(1916, 2, 10, 13, 0), "Female"),
            ("nasNAS1", ts(1924, 1, 1), " male "), (None, None, None),
            ("AW2", ts(2026, 1, 1, 0, 0), "X")]
    out = S.erp_cust_az12(bronze(spark, "erp_cust_az12", rows), AS_OF).collect()
    assert [(r.cid, r.bdate, r.gen) for r in out] == [
        ("AW1", None, "Female"), ("AW1", dt.date(1916, 2, 10), "Female"),
        ("NAS1", dt.date(1924, 1, 1), "Male"), (None, None, "n/a"),
        ("AW2", dt.date(2026, 1, 1), "n/a")]


def test_erp_locations(spark):
    rows = [("CU-1", "DE"), ("CU-1-2", " usa"), ("CU3", " "), (None, None)]
    out = S.erp_loc_a101(bronze(spark, "erp_loc_a101", rows), AS_OF).collect()
    assert [(r.cid, r.cntry) for r in out] == [("CU1", "Germany"), ("CU12", "United States"),
                                               ("CU3", "n/a"), (None, "n/a")]


def test_categories_unchanged(spark):
    rows = [("AB_CD", " Bikes", "Road ", "yes"), ("AB_CD", "Bikes", None, None)]
    out = S.erp_px_cat_g1v2(bronze(spark, "erp_px_cat_g1v2", rows), AS_OF).collect()
    assert [tuple(r)[:4] for r in out] == rows


def test_validity_ranges_of_a_large_key_equal_those_of_a_window(spark):
    rows = [(f"k{n % 3}" if n % 11 else None, n * 7 % 50 if n % 13 else None, n % 20) for n in range(400)] + [("k1", 3, 3)] * 40
    versions = spark.createDataFrame(rows, "key string, days int, id int").select(
        "key", F.date_add(F.lit("2024-01-01"), F.col("days")).alias("start"), "id")
    order = [F.col("start").asc_nulls_first(), F.col("id").asc_nulls_first()]
    plain, spread = (sorted(map(str, close_validity_ranges(versions, "start", "key", order, "end", most).select(
        "key", "start", "id", "end").collect())) for most in (1000, 10))
    assert plain == spread and len(plain) == 440
    assert close_validity_ranges(versions.limit(0), "start", "key", order, "end", 10).count() == 0

"""Column-level cleansing rules on small hand-built rows."""

# Every customer, product and order row below is made up for the tests.

import calendar
import datetime as dt


from spokehouse.functions import cleanse as C
from spokehouse.functions.arith import percent_text, trunc_div
from spokehouse.functions.dates import months_between_boundaries, parse_yyyymmdd, years_between


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_marital_status_codes(spark):
    df = one_col(spark, [" s", "M", "X", None, "m ", "Married"])
    got = [r[0] for r in df.select(C.decode_marital_status("v")).collect()]
    assert got == ["Single", "Married", "n/a", "n/a", "Married", "n/a"]


def test_crm_and_erp_gender_differ_on_full_words(spark):
    df = one_col(spark, ["Female", "F", " f", "U", None])
    crm = [r[0] for r in df.select(C.decode_crm_gender("v")).collect()]
    erp = [r[0] for r in df.select(C.decode_erp_gender("v")).collect()]
    assert crm == ["n/a", "Female", "Female", "n/a", "n/a"]
    assert erp == ["Female", "Female", "Female", "n/a", "n/a"]


def test_erp_gender_words_and_blanks(spark):
    df = one_col(spark, ["FEMALE", " male ", "Male", " ", "X"])
    assert [r[0] for r in df.select(C.decode_erp_gender("v")).collect()] == [
        "Female", "Male", "Male", "n/a", "n/a"]


def test_product_line_codes(spark):
    df = one_col(spark, ["s ", "T", None, " m", "r", "X"])
    assert [r[0] for r in df.select(C.decode_product_line("v")).collect()] == [
        "other Sales", "Touring", "n/a", "Mountain", "Road", "n/a"]


def test_product_key_split(spark):
    df = one_col(spark, ["AB-CD-XY-100", "AB", None])
    rows = df.select(C.category_id("v"), C.product_number("v")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "XY-100"), ("AB", ""), (None, None)]


def test_prefix_strip_ignores_case_once(spark):
    df = one_col(spark, ["NASAW1", "AW1", "NASNAS1", "nasAW2", "NA", None])
    assert [r[0] for r in df.select(C.strip_prefix_ignore_case("v", "NAS")).collect()] == [
        "AW1", "AW1", "NAS1", "AW2", "NA", None]


def test_country_normalisation(spark):
    df = one_col(spark, ["DE", " USA", " ", None, " France ", "usa", "de", "Germany", "\t"])
    assert [r[0] for r in df.select(C.normalize_country("v")).collect()] == [
        "Germany", "United States", "n/a", "n/a", "France", "United States", "Germany",
        "Germany", "\t"]


def test_padding_flags_both_ends_only_spaces(spark):
    df = one_col(spark, [" a", "a ", "a", "a\t", None])
    assert [r[0] for r in df.select(C.padded("v")).collect()] == [True, True, False, False, None]


def test_yyyymmdd_parsing(spark):
    df = one_col(spark, [20130228, 0, 32154, None, 20130230, -1234567, 123456789], "int")
    got = [r[0] for r in df.select(parse_yyyymmdd("v")).collect()]
    assert got == [dt.date(2013, 2, 28), None, None, None, None, None, None]


def test_yyyymmdd_parsing_accepts_exactly_the_real_days(spark):
    years = [1000, 1582, 1900, 2000, 2023, 2024, 2100, 9999]
    values = spark.createDataFrame([(y,) for y in years], "y int").crossJoin(
        spark.range(10_000)).selectExpr("cast(y * 10000 + id as int) v")
    got = {v: day for v, day in values.select("v", parse_yyyymmdd("v")).collect() if day}
    days = [dt.date(y, 1, 1) + dt.timedelta(n) for y in years for n in range(365 + calendar.isleap(y))]
    assert got == {d.year * 10_000 + d.month * 100 + d.day: d for d in days}


def test_yyyymmdd_parsing_reads_no_text(spark):
    plan = one_col(spark, [20130228], "int").select(parse_yyyymmdd("v"))._jdf.queryExecution().analyzed().toString()
    assert "as string" not in plan and "gettimestamp" not in plan


def test_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31), dt.date(2021, 1, 1)),
                                (dt.date(2010, 12, 29), dt.date(2014, 1, 28))], "a date, b date")
    rows = df.select(years_between("a", "b"), months_between_boundaries("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (4, 37)]


def test_truncating_division(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (7, 0), (None, 2), (5, None), (-7, -2)],
                               "a int, b int")
    assert [r[0] for r in df.select(trunc_div("a", "b")).collect()] == [-3, 3, None, None,
                                                                           None, 3]


def test_truncating_division_is_exact_beyond_doubles(spark):
    df = spark.createDataFrame([(2 ** 62 + 1, 1), (-(2 ** 62) - 3, 2)], "a long, b long")
    assert [r[0] for r in df.select(trunc_div("a", "b")).collect()] == [2 ** 62 + 1,
                                                                           -(2 ** 61) - 1]


def test_percent_text(spark):
    df = spark.createDataFrame([(3, 6), (2, 6), (1, 6), (None, 6), (1, 0), (1, 3), (2, 3),
                                (201, 20000), (0, 5)], "p long, w long")
    assert [r[0] for r in df.select(percent_text("p", "w")).collect()] == [
        "50%", "33.33%", "16.67%", "%", None, "33.33%", "66.67%", "1.01%", "0%"]


def test_percent_text_exact_for_huge_totals(spark):
    big = 10 ** 17
    df = spark.createDataFrame([(big, 3 * big)], "p long, w long")
    assert df.select(percent_text("p", "w")).first()[0] == "33.33%"

"""Silver layer: cleansing transforms from bronze rows to the six silver tables.

Each transform takes bronze rows (raw rows that passed the length limit) and
the run instant, and returns the silver table with ``dwh_create_date``
stamped.  Only the customer and product transforms shuffle (one window each);
the other four are single projections that stay in the scan's stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..functions.dates import instant, parse_yyyymmdd
from ..operators.dedup import latest_per_key
from ..operators.periods import close_validity_ranges
from ..schemas import SILVER_SCHEMAS


def load_stamp(as_of: _dt.datetime) -> Column:
    """The run instant as a ``timestamp_ntz`` literal."""
    return instant(as_of).alias("dwh_create_date")


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = SILVER_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def crm_cust_info(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One current row per customer id, with trimmed names and decoded codes.

    The newest row wins: greatest creation date compared as text (binary
    order), NULL dates last; ties go to the smallest raw key, names and codes,
    NULL first.  Rows without an id are dropped.
    """
    newest_first = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    current = latest_per_key(bronze.where(F.col("cst_id").isNotNull()), "cst_id", newest_first)
    return _conform(current.select(*customer_columns(), "cst_create_date", load_stamp(as_of)),
                    "crm_cust_info")


def customer_columns() -> list[Column]:
    """A customer's id, number, trimmed names and decoded codes, from the raw columns."""
    return [F.col("cst_id"), F.col("cst_key"),
            F.trim("cst_firstname").alias("cst_firstname"),
            F.trim("cst_lastname").alias("cst_lastname"),
            C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
            C.decode_crm_gender("cst_gndr").alias("cst_gndr")]


def customer_versions(bronze: DataFrame) -> DataFrame:
    """Every version of each customer with its validity range.

    A version is one creation date (text, in binary order) of a customer id;
    NULL is a date of its own, before all others.  Of several rows with one
    date the smallest raw values count, NULL first, as for current customers.
    A version ends where the next begins; the last one is current.
    """
    ties = [F.col(c).asc_nulls_first() for c in
            ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    versions = latest_per_key(bronze.where(F.col("cst_id").isNotNull()), ["cst_id", "cst_create_date"], ties)
    following = F.lead("cst_create_date").over(
        Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first()))
    return versions.select(*customer_columns(), F.col("cst_create_date").alias("valid_from"),
                           following.alias("valid_to"), following.isNull().alias("is_current"))


def crm_prd_info(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Product history with split keys, default costs and validity ranges.

    Every row is kept.  A version's end is the next version's start minus one
    day within the same raw key (ordered by raw start, then id, then the other
    raw columns), NULL for the last version; the source's own end dates are
    ignored.  Versions follow each other by the raw key, before it is shortened.
    """
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    closed = close_validity_ranges(bronze, "prd_start_dt", "prd_key", order, "_valid_to")
    return _conform(closed.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_zero("prd_cost").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_valid_to").alias("prd_end_dt"),
        load_stamp(as_of)), "crm_prd_info")


def crm_sales_details(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Order lines with real dates and repaired amounts.

    Both repairs read the *raw* values in one projection, so their results can
    still disagree; the consistency check reports what remains.
    """
    raw = ("sls_sales", "sls_quantity", "sls_price")
    return _conform(bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        C.repaired_sales(*raw).alias("sls_sales"),
        "sls_quantity",
        C.repaired_price(*raw).alias("sls_price"),
        load_stamp(as_of)), "crm_sales_details")


def erp_cust_az12(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Demographics with joinable customer numbers; future birthdates become NULL."""
    as_of_ts = instant(as_of)
    return _conform(bronze.select(
        C.strip_prefix_ignore_case("cid", "NAS").alias("cid"),
        C.null_after("bdate", as_of_ts).alias("bdate"),
        C.decode_erp_gender("gen").alias("gen"),
        load_stamp(as_of)), "erp_cust_az12")


def erp_loc_a101(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Locations with separators removed from customer numbers and countries normalised."""
    return _conform(bronze.select(
        C.remove_char("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
        load_stamp(as_of)), "erp_loc_a101")


def erp_px_cat_g1v2(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Product categories, carried over unchanged."""
    return _conform(bronze.select("id", "cat", "subcat", "maintenance", load_stamp(as_of)),
                    "erp_px_cat_g1v2")


#: Silver transform per extract name.
TRANSFORMS = {
    "crm_cust_info": crm_cust_info,
    "crm_prd_info": crm_prd_info,
    "crm_sales_details": crm_sales_details,
    "erp_loc_a101": erp_loc_a101,
    "erp_cust_az12": erp_cust_az12,
    "erp_px_cat_g1v2": erp_px_cat_g1v2,
}

"""Data-quality checks over the silver and gold layers.

A *violation* check returns the offending rows, so an empty result means the
check passes.  A *domain* listing returns the distinct values of a coded
column for a person to review.  The two reports run every check of a layer
and count what each returns.

Padding checks flag spaces at either end of a value; NULL values are never
flagged.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleanse import padded
from ..operators.joins import lookup
from .warehouse import Gold, Layers, warehouse_for

EARLIEST_PLAUSIBLE_BIRTHDATE = _dt.date(1924, 1, 1)
# Raw integer dates outside this range are implausible.
EARLIEST_RAW_DATE, LATEST_RAW_DATE = 19000101, 20500101


def repeated_keys(df: DataFrame, key: str, count_name: str, include_null: bool) -> DataFrame:
    """Keys held by more than one row (and the NULL key, when ``include_null``)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    flagged = F.col(count_name) > F.lit(1)
    if include_null:
        flagged = flagged | F.col(key).isNull()
    return counts.where(flagged)


# ------------------------------------------------------------------ silver transforms
def customer_id_violations(cust: DataFrame) -> DataFrame:
    """Customer ids that are NULL or held by more than one row, with their row count."""
    return repeated_keys(cust, "cst_id", "row_count", include_null=True)


def customer_key_padding(cust: DataFrame) -> DataFrame:
    """Customer numbers with spaces at either end."""
    return cust.where(padded("cst_key")).select("cst_key")


def product_id_violations(prd: DataFrame) -> DataFrame:
    """Product version ids that are NULL or held by more than one row, with their row count."""
    return repeated_keys(prd, "prd_id", "row_count", include_null=True)


def product_name_padding(prd: DataFrame) -> DataFrame:
    """Product names with spaces at either end; repeats stay."""
    return prd.where(padded("prd_nm")).select("prd_nm")


def product_cost_violations(prd: DataFrame) -> DataFrame:
    """Product costs that are negative or NULL; repeats stay."""
    return prd.where((F.col("prd_cost") < F.lit(0)) | F.col("prd_cost").isNull()).select("prd_cost")


def product_date_order_violations(prd: DataFrame) -> DataFrame:
    """Product versions that end before they start."""
    return prd.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def raw_due_date_violations(bronze_sales: DataFrame) -> DataFrame:
    """Raw due dates that are <= 0, not eight digits, or outside 1900-01-01..2050-01-01; 0 shown as NULL."""
    d = F.col("sls_due_dt")
    bad = ((d <= F.lit(0)) | (F.length(d.cast("string")) != F.lit(8))
           | (d > F.lit(LATEST_RAW_DATE)) | (d < F.lit(EARLIEST_RAW_DATE)))
    return bronze_sales.where(bad).select(F.nullif(d, F.lit(0)).alias("sls_due_dt"))


def sales_date_order_violations(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they shipped or fell due."""
    o = F.col("sls_order_dt")
    return sales.where((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt")))


def sales_consistency_violations(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) triples that disagree or are NULL or <= 0, sorted."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = ((s != q.cast("long") * p) | s.isNull() | q.isNull() | p.isNull()
           | (s <= F.lit(0)) | (q <= F.lit(0)) | (p <= F.lit(0)))
    return (sales.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in ("sls_sales", "sls_quantity",
                                                              "sls_price")]))


def birthdate_range_violations(demo: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct birthdates before 1924-01-01 or after the run date."""
    b = F.col("bdate")
    bad = (b < F.lit(EARLIEST_PLAUSIBLE_BIRTHDATE)) | (b > F.lit(as_of.date()))
    return demo.where(bad).select("bdate").distinct()


def category_padding(cat: DataFrame) -> DataFrame:
    """Category rows with spaces at either end of category, subcategory or maintenance."""
    return cat.where(padded("cat") | padded("subcat") | padded("maintenance"))


# ------------------------------------------------------------------ gold transforms
def fact_orphans(g: Gold) -> DataFrame:
    """Fact rows missing a customer or a product, with every column of all three relations.

    The orphan rows carry a NULL key on at least one side, which is exactly
    the key they are joined on; the skew-aware lookup keeps those NULL keys
    from gathering in one shuffle partition.
    """
    f = g.fact_sales.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    c_cols = [(c, "dim_customer_key" if c == "customer_key" else c)
              for c in g.dim_customers.columns]
    p_cols = [(c, "dim_product_key" if c == "product_key" else c)
              for c in g.dim_products.columns]
    with_c = lookup(f, g.dim_customers, "customer_key", "customer_key", c_cols,
                    dim_rows=g.row_counts.get("dim_customers"))
    joined = lookup(with_c, g.dim_products, "product_key", "product_key", p_cols,
                    dim_rows=g.row_counts.get("dim_products"))
    return joined.select(*f.columns, *[out for _, out in c_cols], *[out for _, out in p_cols])


# ------------------------------------------------------------------ all checks
def _distinct(layers: Layers, name: str, column: str) -> DataFrame:
    return layers.silver(name).select(column).distinct()


#: Kind of each silver check, and the rows it returns over a set of layers.
SILVER_CHECKS: dict[str, tuple[str, Callable[[Layers], DataFrame]]] = {
    "check_customer_id": ("violation", lambda w: customer_id_violations(w.silver("crm_cust_info"))),
    "check_customer_key_spaces": ("violation", lambda w: customer_key_padding(w.silver("crm_cust_info"))),
    "domain_marital_status": ("domain", lambda w: _distinct(w, "crm_cust_info", "cst_marital_status")),
    "check_product_id": ("violation", lambda w: product_id_violations(w.silver("crm_prd_info"))),
    "check_product_name_spaces": ("violation", lambda w: product_name_padding(w.silver("crm_prd_info"))),
    "check_product_cost": ("violation", lambda w: product_cost_violations(w.silver("crm_prd_info"))),
    "domain_product_line": ("domain", lambda w: _distinct(w, "crm_prd_info", "prd_line")),
    "check_product_date_order": ("violation", lambda w: product_date_order_violations(w.silver("crm_prd_info"))),
    "check_raw_due_dates": ("violation", lambda w: raw_due_date_violations(w.bronze("crm_sales_details"))),
    "check_sales_date_order": ("violation", lambda w: sales_date_order_violations(w.silver("crm_sales_details"))),
    "check_sales_consistency": ("violation", lambda w: sales_consistency_violations(w.silver("crm_sales_details"))),
    "check_birthdate_range": ("violation", lambda w: birthdate_range_violations(w.silver("erp_cust_az12"), w.as_of)),
    "domain_gender": ("domain", lambda w: _distinct(w, "erp_cust_az12", "gen")),
    "domain_country": ("domain", lambda w: _distinct(w, "erp_loc_a101", "cntry").orderBy(F.col("cntry").asc_nulls_first())),
    "check_category_spaces": ("violation", lambda w: category_padding(w.silver("erp_px_cat_g1v2"))),
    "domain_maintenance": ("domain", lambda w: _distinct(w, "erp_px_cat_g1v2", "maintenance")),
}

#: The rows that each gold check returns; all look for violations.
GOLD_CHECKS: dict[str, Callable[[Layers], DataFrame]] = {
    "check_customer_key_unique": lambda w: _repeated(w.gold().dim_customers, "customer_key"),
    "check_product_key_unique": lambda w: _repeated(w.gold().dim_products, "product_key"),
    "check_customer_id_unique_gold": lambda w: _repeated(w.gold().dim_customers, "customer_id"),
    "check_product_number_unique_gold": lambda w: _repeated(w.gold().dim_products, "product_number"),
    "check_fact_orphans": lambda w: fact_orphans(w.gold()),
}


def _repeated(dimension: DataFrame, key: str) -> DataFrame:
    return repeated_keys(dimension, key, "duplicate_count", include_null=False)


def _rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    check = GOLD_CHECKS[name] if name in GOLD_CHECKS else SILVER_CHECKS[name][1]
    return check(warehouse_for(spark, source_dir).layers())


# ------------------------------------------------------------------ silver jobs
def check_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer ids that are NULL or repeated (silver keeps one row per id)."""
    return _rows(spark, source_dir, "check_customer_id")


def check_customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer numbers with spaces at either end."""
    return _rows(spark, source_dir, "check_customer_key_spaces")


def domain_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct marital statuses in silver customers, for review."""
    return _rows(spark, source_dir, "domain_marital_status")


def check_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product version ids that are NULL or repeated."""
    return _rows(spark, source_dir, "check_product_id")


def check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product names with spaces at either end."""
    return _rows(spark, source_dir, "check_product_name_spaces")


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions with a negative or NULL cost."""
    return _rows(spark, source_dir, "check_product_cost")


def domain_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product lines in silver products, for review."""
    return _rows(spark, source_dir, "domain_product_line")


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions whose end falls before their start."""
    return _rows(spark, source_dir, "check_product_date_order")


def check_raw_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze due dates that are not plausible ``yyyymmdd`` integers (0 shown as NULL)."""
    return _rows(spark, source_dir, "check_raw_due_dates")


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines ordered after they shipped or fell due."""
    return _rows(spark, source_dir, "check_sales_date_order")


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales triples still inconsistent or non-positive after repair."""
    return _rows(spark, source_dir, "check_sales_consistency")


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver birthdates before 1924 or after the run date."""
    return _rows(spark, source_dir, "check_birthdate_range")


def domain_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ERP genders in silver demographics, for review."""
    return _rows(spark, source_dir, "domain_gender")


def domain_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct silver countries, sorted, for review."""
    return _rows(spark, source_dir, "domain_country")


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver category rows with padded text."""
    return _rows(spark, source_dir, "check_category_spaces")


def domain_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct maintenance flags in silver categories, for review."""
    return _rows(spark, source_dir, "domain_maintenance")


# ------------------------------------------------------------------ gold jobs
def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer surrogate keys held by more than one dimension row."""
    return _rows(spark, source_dir, "check_customer_key_unique")


def check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product surrogate keys held by more than one dimension row."""
    return _rows(spark, source_dir, "check_product_key_unique")


def check_customer_id_unique_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids repeated in the dimension, exposing repeated ERP rows."""
    return _rows(spark, source_dir, "check_customer_id_unique_gold")


def check_product_number_unique_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers repeated in the dimension (they multiply fact rows)."""
    return _rows(spark, source_dir, "check_product_number_unique_gold")


def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rows missing a customer or a product, with all columns."""
    return _rows(spark, source_dir, "check_fact_orphans")


# ------------------------------------------------------------------ reports
def _counted(check: DataFrame, name: str) -> DataFrame:
    return check.agg(F.count(F.lit(1)).alias("rows_returned")).select(
        F.lit(name).alias("check_name"), "rows_returned")


def count_silver(layers: Layers) -> DataFrame:
    """Every silver check with the number of rows it returns over ``layers``.

    The counts form one plan (a union of small aggregates), so Spark schedules
    the checks together and each reads only the columns it tests.
    """
    return reduce(DataFrame.unionByName, [_counted(check(layers), name).select(
        "check_name", F.lit(kind).alias("check_kind"), "rows_returned",
        (F.col("rows_returned") == F.lit(0)).alias("passed") if kind == "violation"
        else F.lit(None).cast("boolean").alias("passed"))
        for name, (kind, check) in SILVER_CHECKS.items()])


def count_gold(layers: Layers) -> DataFrame:
    """Every gold check with the number of rows it returns over ``layers``."""
    return reduce(DataFrame.unionByName, [_counted(check(layers), name).select(
        "check_name", "rows_returned", (F.col("rows_returned") == F.lit(0)).alias("passed"))
        for name, check in GOLD_CHECKS.items()])


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver check with the number of rows it returns, over one state of the layer."""
    return count_silver(warehouse_for(spark, source_dir).layers())


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gold check with the number of rows it returns, over one published gold state."""
    return count_gold(warehouse_for(spark, source_dir).layers())

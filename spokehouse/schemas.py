"""Declared schemas of the raw extracts and of the silver and gold relations.

Every column is nullable and no key is declared: keys are conventions that the
quality checks test after each load.  Integer ids are 64-bit because the
source systems outgrow 32 bits at full size; repaired money amounts and all
aggregates are 64-bit as well.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: The six raw extracts, in load order, with their declared column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _S)),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _TS), ("gen", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

#: Extract names in the order the bronze load processes them.
EXTRACT_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

#: Silver tables: cleansed copies, each stamped with its load instant.
SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _S),
        ("dwh_create_date", _TS)),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D), ("dwh_create_date", _TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _D), ("sls_ship_dt", _D), ("sls_due_dt", _D),
        ("sls_sales", _L), ("sls_quantity", _I), ("sls_price", _L), ("dwh_create_date", _TS)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S), ("dwh_create_date", _TS)),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S), ("dwh_create_date", _TS)),
    "erp_px_cat_g1v2": _schema(
        ("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S), ("dwh_create_date", _TS)),
}

#: Gold star schema.
GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        ("customer_key", _L), ("customer_id", _L), ("customer_number", _S),
        ("first_name", _S), ("last_name", _S), ("country", _S), ("marital_status", _S),
        ("gender", _S), ("birthdate", _D), ("create_date", _S)),
    "dim_products": _schema(
        ("product_key", _L), ("product_id", _L), ("product_number", _S), ("product_name", _S),
        ("category_id", _S), ("category", _S), ("subcategory", _S), ("maintenance", _S),
        ("cost", _I), ("product_line", _S), ("start_date", _D)),
    "fact_sales": _schema(
        ("order_number", _S), ("product_key", _L), ("customer_key", _L), ("order_date", _D),
        ("shipping_date", _D), ("due_date", _D), ("sales_amount", _L), ("quantity", _I),
        ("price", _L)),
}

GOLD_NAMES: tuple[str, ...] = tuple(GOLD_SCHEMAS)

#: What each gold column holds, shown wherever the relations are browsed.
GOLD_DESCRIPTIONS: dict[str, dict[str, str]] = {
    "dim_customers": {
        "customer_key": "Number of this row in the dimension; sales refer to it.",
        "customer_id": "Id of the customer in the CRM system.",
        "customer_number": "Customer number shared by the CRM and ERP systems.",
        "first_name": "Given name, without padding.",
        "last_name": "Family name, without padding.",
        "country": "Where the customer lives, by full country name; n/a if the ERP system leaves it blank.",
        "marital_status": "Single, Married or n/a.",
        "gender": "Male, Female or n/a; the CRM value counts before the ERP value.",
        "birthdate": "Date of birth; NULL if unknown or in the future.",
        "create_date": "When the CRM system recorded this version of the customer, as text.",
    },
    "dim_products": {
        "product_key": "Number of this row in the dimension; sales refer to it.",
        "product_id": "Id of the current product version in the CRM system.",
        "product_number": "Product number that order lines carry.",
        "product_name": "Name under which the product is sold.",
        "category_id": "Id of the category and subcategory in the ERP system.",
        "category": "Broad product group.",
        "subcategory": "Narrower group inside the category.",
        "maintenance": "Yes if the product needs maintenance, else No.",
        "cost": "Cost of one unit in whole currency units; 0 if unknown.",
        "product_line": "Range to which the product belongs, or n/a.",
        "start_date": "First day on which the current version is valid.",
    },
    "fact_sales": {
        "order_number": "Order to which this line belongs; an order can have several lines.",
        "product_key": "The product sold, in dim_products; NULL if it is not known there.",
        "customer_key": "The buyer, in dim_customers; NULL if not known there.",
        "order_date": "Day of the order; NULL if the source date is not a real day.",
        "shipping_date": "Day on which the line was shipped.",
        "due_date": "Day by which payment is due.",
        "sales_amount": "Amount of the line in whole currency units, after repair.",
        "quantity": "Units sold.",
        "price": "Price of one unit in whole currency units, after repair.",
    },
}

#: Longest text value, in Unicode code points, that the warehouse accepts.
MAX_TEXT_LENGTH = 50


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the string columns, in declared order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]

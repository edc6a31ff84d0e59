"""Column expressions that cleanse raw CRM and ERP values.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.  Padding means U+0020 only:
``F.trim`` removes spaces and leaves tabs and carriage returns in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .arith import trunc_div

NOT_AVAILABLE = "n/a"

# Code tables of the source systems; keys are compared after trimming spaces
# and upper-casing the raw value.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_code(c) -> Column:
    """The raw code with surrounding spaces removed, in upper case."""
    return F.upper(F.trim(_col(c)))


def decode(c, codes: dict[str, str], default: str | Column = NOT_AVAILABLE) -> Column:
    """Map a raw code through ``codes`` after trim and upper-casing.

    Unknown codes and NULL give ``default``.
    """
    key = normalized_code(c)
    expr = None
    for code, label in codes.items():
        expr = (F.when(key == F.lit(code), F.lit(label)) if expr is None
                else expr.when(key == F.lit(code), F.lit(label)))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def decode_marital_status(c) -> Column:
    """S gives Single, M gives Married, anything else n/a."""
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c) -> Column:
    """F gives Female, M gives Male, anything else (the full words too) n/a."""
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c) -> Column:
    """M Mountain, R Road, S other Sales, T Touring, anything else n/a."""
    return decode(c, PRODUCT_LINE_CODES)


def decode_erp_gender(c) -> Column:
    """F or FEMALE gives Female, M or MALE gives Male, anything else n/a."""
    return decode(c, ERP_GENDER_CODES)


def normalize_country(c) -> Column:
    """Known country codes to names; blank or NULL to n/a; anything else trimmed, case kept."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(NOT_AVAILABLE)).otherwise(
        decode(c, COUNTRY_CODES, default=trimmed))


def category_id(raw_key) -> Column:
    """Characters 1-5 of a raw product key with ``-`` written as ``_``."""
    return F.translate(F.substring(_col(raw_key), 1, 5), "-", "_")


def product_number(raw_key) -> Column:
    """Characters 7 onward of a raw product key (empty when shorter)."""
    return F.substr(_col(raw_key), F.lit(7))


def strip_prefix_ignore_case(c, prefix: str) -> Column:
    """Remove one leading ``prefix``, compared without regard to letter case."""
    col = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(col, 1, n)) == F.lit(prefix.upper()),
                  F.substr(col, F.lit(n + 1))).otherwise(col)


def remove_char(c, ch: str) -> Column:
    """Remove every occurrence of one character."""
    return F.translate(_col(c), ch, "")


def padded(c) -> Column:
    """True when a value has spaces at either end; NULL stays NULL (not flagged)."""
    col = _col(c)
    return col != F.trim(col)


def default_zero(c) -> Column:
    """NULL becomes 0; every other value, negatives included, passes through."""
    return F.coalesce(_col(c), F.lit(0))


def null_after(c, limit: Column) -> Column:
    """The value's date, or NULL when the value is NULL or later than ``limit``."""
    col = _col(c)
    return F.when(col <= limit, F.to_date(col))


def resolve_gender(crm, erp) -> Column:
    """The CRM gender unless it is n/a; then the ERP gender; then n/a."""
    crm_col, erp_col = _col(crm), _col(erp)
    return F.when(crm_col != F.lit(NOT_AVAILABLE), crm_col).otherwise(
        F.coalesce(erp_col, F.lit(NOT_AVAILABLE)))


def _line_total(quantity, price) -> Column:
    return _col(quantity).cast("long") * F.abs(_col(price).cast("long"))


def repaired_sales(sales, quantity, price) -> Column:
    """Raw sales, or quantity x |price| when sales is NULL, <= 0 or disagrees with it.

    Reads raw values only; combine with :func:`repaired_price` in one
    projection so that neither repair sees the other's output.
    """
    s = _col(sales)
    q, p = _col(quantity), _col(price)
    bad = s.isNull() | (s <= F.lit(0)) | (q.isNotNull() & p.isNotNull()
                                          & (s.cast("long") != _line_total(q, p)))
    return F.when(bad, _line_total(q, p)).otherwise(s.cast("long"))


def repaired_price(sales, quantity, price) -> Column:
    """Raw price, or raw sales / quantity truncated toward zero when price is NULL or <= 0."""
    p = _col(price)
    return F.when(p.isNull() | (p <= F.lit(0)), trunc_div(_col(sales), _col(quantity))) \
        .otherwise(p.cast("long"))

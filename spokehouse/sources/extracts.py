"""Reading the six raw CRM and ERP extracts.

Each extract is read with its declared schema: columns bind by name for
Parquet and by position for delimited text (the source systems export
headers that are not trusted).  Nothing is trimmed, deduplicated or repaired
here; that is the silver layer's job.

The only rule applied on the way in is the text-length limit: a row whose
text value exceeds :data:`~spokehouse.schemas.MAX_TEXT_LENGTH` Unicode code
points is quarantined rather than loaded, and the quarantine records which
column broke the limit and with what value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MAX_TEXT_LENGTH, RAW_SCHEMAS, text_columns
from ..session import join_path

#: File formats the extract reader understands.
FORMATS = ("parquet", "csv")

#: Where the source systems leave their delimited-text files, below their common root.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}

#: Columns of the quarantine listing.
REJECT_COLUMNS = ("table_name", "column_name", "bad_value", "char_length")

#: Column holding a delimited-text line that does not parse against the declared types.
CORRUPT_RECORD = "_corrupt_record"


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one extract: a file or a folder of part files."""
    return join_path(source_dir, f"{name}.{fmt}")


def read_extract(spark: SparkSession, source_dir: str, name: str,
                 fmt: str = "parquet", file: str | None = None) -> DataFrame:
    """Read one raw extract with its declared column names, order and types.

    ``file`` is its path inside ``source_dir``, if not the extract's own name.
    """
    schema = RAW_SCHEMAS[name]
    path = join_path(source_dir, file) if file else extract_path(source_dir, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "csv":
        # Quotes are data and padding is data: the exporters neither quote
        # fields nor strip them, and the padding is what cleansing repairs.
        # A line that does not parse keeps its text in CORRUPT_RECORD and is
        # quarantined instead of loading with silently NULLed fields.
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_RECORD, T.StringType())])
        return (spark.read.schema(with_corrupt)
                .options(header=True, sep=",", quote="", escape="",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         timestampNTZFormat="yyyy-MM-dd[['T'][ ]HH:mm:ss[.SSSSSS]]",
                         mode="PERMISSIVE", enforceSchema=True,
                         columnNameOfCorruptRecord=CORRUPT_RECORD)
                .csv(path))
    raise ValueError(f"unknown extract format {fmt!r}; expected one of {FORMATS}")


def _overlong(name: str) -> Column:
    return F.char_length(F.col(name)) > F.lit(MAX_TEXT_LENGTH)


def first_overlong_column(name: str, columns: list[str] | None = None) -> Column:
    """Why a raw row is rejected, else NULL.

    The name of the first text column, in declared order, that is too long;
    for delimited text read with ``columns`` holding :data:`CORRUPT_RECORD`, a
    line that did not parse is rejected first, under that name.
    """
    reasons = []
    if columns is not None and CORRUPT_RECORD in columns:
        reasons.append(F.when(F.col(CORRUPT_RECORD).isNotNull(), F.lit(CORRUPT_RECORD)))
    reasons += [F.when(_overlong(c), F.lit(c)) for c in text_columns(RAW_SCHEMAS[name])]
    return F.coalesce(*reasons) if reasons else F.lit(None).cast("string")


def first_overlong_value(name: str, columns: list[str] | None = None) -> Column:
    """The value behind :func:`first_overlong_column`, exactly as read; else NULL."""
    values = []
    if columns is not None and CORRUPT_RECORD in columns:
        values.append(F.col(CORRUPT_RECORD))
    values += [F.when(_overlong(c), F.col(c)) for c in text_columns(RAW_SCHEMAS[name])]
    return F.coalesce(*values) if values else F.lit(None).cast("string")


def accepted_rows(raw: DataFrame, name: str) -> DataFrame:
    """Rows that parsed and whose text values all fit the length limit (NULL and empty pass)."""
    declared = [f.name for f in RAW_SCHEMAS[name].fields]
    return raw.where(first_overlong_column(name, raw.columns).isNull()).select(*declared)


def rejected_rows(raw: DataFrame, name: str) -> DataFrame:
    """Quarantine listing: one row per raw row that is rejected, with column and value."""
    reason = first_overlong_column(name, raw.columns)
    bad_value = first_overlong_value(name, raw.columns)
    return (raw.where(reason.isNotNull())
            .select(F.lit(name).alias("table_name"),
                    reason.alias("column_name"),
                    bad_value.alias("bad_value"),
                    F.char_length(bad_value).cast("int").alias("char_length")))


def read_bronze_rows(spark: SparkSession, source_dir: str, name: str,
                     fmt: str = "parquet") -> DataFrame:
    """Raw rows that the bronze load keeps, computed lazily from the extract."""
    return accepted_rows(read_extract(spark, source_dir, name, fmt), name)

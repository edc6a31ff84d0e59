"""Delimited-text extracts load to the same silver and gold as Parquet extracts."""

import collections
import os

import pytest

from spokehouse.plans.warehouse import LoadError, Warehouse, load_source_files, warehouse_for
from spokehouse.schemas import EXTRACT_NAMES
from spokehouse.sources.extracts import SOURCE_FILES

from run_instant import AS_OF


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_csv_extracts_match_parquet_extracts(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    csv_dir = os.path.join(scratch, "csv")
    for name in EXTRACT_NAMES:
        # Export as the source systems do: a header, no quoting, padding kept.
        (spark.read.parquet(os.path.join(src, f"{name}.parquet")).coalesce(1).write
         .options(header=True, quote="", escape="", ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
                  emptyValue="")
         .csv(os.path.join(csv_dir, SOURCE_FILES[name])))
    from_csv = Warehouse(spark, csv_dir, AS_OF, root=os.path.join(scratch, "a"),
                         source_format="csv", files=SOURCE_FILES)
    from_parquet = Warehouse(spark, src, AS_OF, root=os.path.join(scratch, "b"))
    for name in EXTRACT_NAMES:
        assert _bag(from_csv.silver(name)) == _bag(from_parquet.silver(name)), name
    assert _bag(from_csv.gold().fact_sales) == _bag(from_parquet.gold().fact_sales)


def test_unparsable_lines_are_quarantined(spark, scratch):
    csv_dir = os.path.join(scratch, "csv")
    os.makedirs(csv_dir)
    # Made-up extract lines for the test; the second has a price that is not a number.
    lines = ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
             "sls_sales,sls_quantity,sls_price",
             "SO1,P-1,11000,20240105,20240110,20240115,20,2,10",
             "SO2,P-1,11000,20240105,20240110,20240115,20,2,ten",
             "SO3,P-2,,0,20240110,20240115,,1,"]
    with open(os.path.join(csv_dir, "crm_sales_details.csv"), "w") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    headers = {"crm_cust_info": "cst_id,cst_key,cst_firstname,cst_lastname,"
                                "cst_marital_status,cst_gndr,cst_create_date",
               "crm_prd_info": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
               "erp_loc_a101": "cid,cntry", "erp_cust_az12": "cid,bdate,gen",
               "erp_px_cat_g1v2": "id,cat,subcat,maintenance"}
    for name, header in headers.items():
        with open(os.path.join(csv_dir, f"{name}.csv"), "w") as fh:
            fh.write(header + "\n")
    wh = Warehouse(spark, csv_dir, AS_OF, root=os.path.join(scratch, "wh"), source_format="csv")
    sales = wh.silver("crm_sales_details").orderBy("sls_ord_num").collect()
    assert [r.sls_ord_num for r in sales] == ["SO1", "SO3"]
    assert sales[1].sls_order_dt is None and sales[1].sls_cust_id is None
    rejects = wh.rejects().collect()
    assert [(r.table_name, r.column_name) for r in rejects] == [
        ("crm_sales_details", "_corrupt_record")]
    assert rejects[0].bad_value.startswith("SO2,")


def test_source_files_load_where_they_lie(spark, scratch):
    # Made-up source files for the test, with the lines that a load must keep or reject.
    long, full = "x" * 51, "y" * 50
    lines = {
        "crm_cust_info": ['1,"C1, Ann ,X,S,F,2024-01-01', ",,,,,,", "2,C2,Ann,X,S,F", "3,C3,Ann,X,S,F,2024-01-01,more",
                          f"4,{long},Ann,X,S,F,", f"4,{full},Ann,X,S,F,", "five,C5,Ann,X,S,F,"],
        "crm_prd_info": ["1,AC-HE-P,Bike,5,R,2024-01-01T00:00:00,2024-02-01T10:30:00.5",
                         "1,AC-HE-P,Bike,5,R,2024-01-01 00:00:00,", "1,AC-HE-P,Bike,5,R,someday,"],
        "crm_sales_details": [], "erp_cust_az12": ["C1,2001-02-03T00:00:00,F"], "erp_loc_a101": ["C1,DE"] * 2,
        "erp_px_cat_g1v2": ["AC_HE,Gear,Helmets,Yes"]}
    for name, file in SOURCE_FILES.items():
        path = os.path.join(scratch, file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(["any header", *lines[name]]) + "\n")
    counts = {r.file_path: (r.table_name, r.rows_read, r.rows_loaded, r.rows_rejected)
              for r in load_source_files(spark, scratch).collect()}
    assert counts == {
        "source_crm/cust_info.csv": ("crm_cust_info", 7, 3, 4), "source_crm/prd_info.csv": ("crm_prd_info", 3, 2, 1),
        "source_crm/sales_details.csv": ("crm_sales_details", 0, 0, 0),
        "source_erp/cust_az12.csv": ("erp_cust_az12", 1, 1, 0), "source_erp/loc_a101.csv": ("erp_loc_a101", 2, 2, 0),
        "source_erp/px_cat_g1v2.csv": ("erp_px_cat_g1v2", 1, 1, 0)}
    wh = warehouse_for(spark, scratch)
    kept = wh.loaded_bronze("crm_cust_info").where("cst_id = 1").first()
    assert (kept.cst_key, kept.cst_firstname) == ('"C1', " Ann ")
    rejected = wh.quarantined("crm_cust_info").select("reject_file", "reject_column").collect()
    assert len(rejected) == 4 and all(r.reject_file.endswith("cust_info.csv") and r.reject_column for r in rejected)

    before = wh.store.current("bronze")
    os.remove(os.path.join(scratch, SOURCE_FILES["erp_loc_a101"]))
    with pytest.raises(LoadError):
        load_source_files(spark, scratch)
    assert warehouse_for(spark, scratch).store.current("bronze") == before

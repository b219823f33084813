"""Deliveries of CSV files: every line accounted for, and all results published as one unit."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from conftest import AS_OF, data_dir
from salesstar.plans import queries

SOURCES = {"cust_info": "crm_cust_info", "prd_info": "crm_prd_info", "sales_details": "crm_sales_details",
           "LOC_A101": "erp_loc_a101", "CUST_AZ12": "erp_cust_az12", "PX_CAT_G1V2": "erp_px_cat_g1v2"}


def place(folder: str, files: dict[str, str]) -> None:
    for path, content in files.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="", encoding="utf-8") as file:
            file.write(content)


def delivered(spark, scale: str) -> dict[str, str]:
    return {r.file_path: r.content for r in spark.read.parquet(f"{data_dir(scale)}/landing_files.parquet").collect()}


def test_gold_is_written_again_after_a_failed_write(spark, monkeypatch):
    from salesstar.plans import warehouse
    silver = warehouse.open_warehouse(spark, data_dir("sf0.001"), AS_OF).silver
    gold = warehouse.StoredGold(spark, silver, f"{warehouse.default_root(spark)}/{warehouse.new_run_id()}/gold")
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "dim_products", lambda *args: spark.range(9).selectExpr("id", "raise_error('stopped') AS x"))
        with pytest.raises(Exception, match="stopped"):
            gold.products.count()
    assert gold.products.count() == queries.dim_products(spark, data_dir("sf0.001"), AS_OF).count()

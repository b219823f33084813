"""Declared schemas of the warehouse tables.

Bronze tables bind extract fields by position, so the order of the fields in
each schema is part of the extract format the source systems deliver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", LONG), ("cst_key", STR), ("cst_firstname", STR), ("cst_lastname", STR),
    ("cst_marital_status", STR), ("cst_gndr", STR), ("cst_create_date", DATE),
)
CRM_PRD_INFO = _schema(
    ("prd_id", LONG), ("prd_key", STR), ("prd_nm", STR), ("prd_cost", INT),
    ("prd_line", STR), ("prd_start_dt", TS), ("prd_end_dt", TS),
)
CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", STR), ("sls_prd_key", STR), ("sls_cust_id", LONG),
    ("sls_order_dt", INT), ("sls_ship_dt", INT), ("sls_due_dt", INT),
    ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT),
)
ERP_CUST_AZ12 = _schema(("cid", STR), ("bdate", DATE), ("gen", STR))
ERP_LOC_A101 = _schema(("cid", STR), ("cntry", STR))
ERP_PX_CAT_G1V2 = _schema(("id", STR), ("cat", STR), ("subcat", STR), ("maintenance", STR))

# Bronze table name -> declared schema, in load order.
BRONZE = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

SILVER_PRODUCTS = _schema(
    ("prd_id", LONG), ("cat_id", STR), ("prd_key", STR), ("prd_nm", STR), ("prd_cost", INT),
    ("prd_line", STR), ("prd_start_dt", DATE), ("prd_end_dt", DATE),
)
SILVER_SALES = _schema(
    ("sls_ord_num", STR), ("sls_prd_key", STR), ("sls_cust_id", LONG),
    ("sls_order_dt", DATE), ("sls_ship_dt", DATE), ("sls_due_dt", DATE),
    ("sls_sales", LONG), ("sls_quantity", INT), ("sls_price", INT),
)

DIM_CUSTOMERS = _schema(
    ("customer_key", LONG), ("customer_id", LONG), ("customer_number", STR),
    ("first_name", STR), ("last_name", STR), ("country", STR), ("marital_status", STR),
    ("gender", STR), ("birth_date", DATE), ("create_date", DATE),
)
DIM_PRODUCTS = _schema(
    ("product_key", LONG), ("product_id", LONG), ("product_number", STR), ("product_name", STR),
    ("category_id", STR), ("category", STR), ("subcategory", STR), ("maintenance", STR),
    ("cost", INT), ("product_line", STR), ("start_date", DATE),
)
FACT_SALES = _schema(
    ("order_number", STR), ("product_key", LONG), ("customer_key", LONG),
    ("order_date", DATE), ("shipping_date", DATE), ("due_date", DATE),
    ("sales_amount", LONG), ("quantity", INT), ("price", INT),
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

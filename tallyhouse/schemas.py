"""Declared schemas of the six raw feeds and the column widths the load enforces.

Text columns are declared with a maximum width in characters; rows with a
longer value are rejected by the Bronze load. Ids are 64-bit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One raw extract: its table name, declared schema and text widths."""

    name: str
    schema: T.StructType
    widths: dict[str, int] = field(default_factory=dict)
    #: Character set of the delimited-file form of the feed.
    encoding: str = "UTF-8"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields
                if isinstance(f.dataType, T.StringType)]


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "date": T.DateType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def _schema(spec: str) -> T.StructType:
    """Nullable struct from ``"name type, ..."`` with the scalar types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


CUSTOMERS = Feed(
    "crm_cust_info",
    _schema("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date"),
    {"cst_key": 10, "cst_firstname": 25, "cst_lastname": 25,
     "cst_marital_status": 10, "cst_gndr": 10},
)
PRODUCTS = Feed(
    "crm_prd_info",
    _schema("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
            "prd_start_dt date, prd_end_dt date"),
    {"prd_key": 25, "prd_nm": 50, "prd_line": 10},
)
SALES = Feed(
    "crm_sales_details",
    _schema("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
            "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, "
            "sls_price int, src_file string"),
    {"sls_ord_num": 25, "sls_prd_key": 25},
)
DEMOGRAPHICS = Feed(
    "erp_cust_az12",
    _schema("cid string, bdate date, gen string"),
    {"cid": 25, "gen": 10},
)
LOCATIONS = Feed(
    "erp_loc_a101",
    _schema("cid string, cntry string"),
    {"cid": 25, "cntry": 25},
)
CATEGORIES = Feed(
    "erp_px_cat_g1v2",
    _schema("id string, cat string, subcat string, maintenance string"),
    {"id": 25, "cat": 25, "subcat": 25, "maintenance": 25},
)

#: Where each feed's delimited extract files sit under a source folder
#: (glob patterns; the sales feed may be split over many extract files).
CSV_LAYOUT = {
    "crm_cust_info": "source_crm/cust_info*.csv",
    "crm_prd_info": "source_crm/prd_info*.csv",
    "crm_sales_details": "source_crm/sales_details*.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12*.csv",
    "erp_loc_a101": "source_erp/LOC_A101*.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2*.csv",
}

#: Columns that are not in the extract files but derived while loading them.
DERIVED_ON_LOAD = {"crm_sales_details": ("src_file",)}

#: The six feeds in load order.
FEEDS: tuple[Feed, ...] = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

#: Business columns of a sales line (everything but the extract file name).
SALES_BUSINESS_COLUMNS = [c for c in SALES.columns if c != "src_file"]

SILVER_SCHEMAS = {
    "crm_cust_info": CUSTOMERS.schema,
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date"),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales double, sls_quantity int, "
        "sls_price double"),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, createdate date"),
    "erp_loc_a101": LOCATIONS.schema,
    "erp_px_cat_g1v2": CATEGORIES.schema,
}

GOLD_SCHEMAS = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount double, quantity int, price double"),
}

"""Fixed schemas of the raw (bronze) tables and the landing zone.

Bronze schemas never evolve and are always passed explicitly; nothing is
inferred.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_COLUMNS = ("customer_id", "name", "country", "email")
PRODUCT_COLUMNS = ("product_id", "name", "category", "price")
SALE_COLUMNS = ("sale_id", "customer_id", "product_id", "quantity", "sale_date")
LINEAGE_COLUMNS = ("batch_date", "source_file")

_LINEAGE = [
    T.StructField("batch_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
]

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sale_date", T.DateType()),
    ]
)

BRONZE_CUSTOMERS = T.StructType(CUSTOMERS.fields + _LINEAGE)
BRONZE_PRODUCTS = T.StructType(PRODUCTS.fields + _LINEAGE)
BRONZE_SALES = T.StructType(SALES.fields + _LINEAGE)

LANDED_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("raw_record", T.StringType()),
    ]
)

RULE_SUITES = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("allowed_values", T.ArrayType(T.StringType())),
    ]
)

BRONZE_SCHEMAS = {
    "customers": BRONZE_CUSTOMERS,
    "products": BRONZE_PRODUCTS,
    "sales": BRONZE_SALES,
}
ENTITIES = ("customers", "products", "sales")

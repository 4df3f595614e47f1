"""Which raw files stand behind each row of the gold tables.

A gold row pairs a sale with all clean rows of its customer and of its product.
So it goes back to the files of these sales and of every raw record behind those
clean rows.  Ids are reduced to distinct (id, file) rows before they meet groups,
which keeps a busy customer or product as small as its number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.gold import GROUP_COLUMNS
from shoplake.operators.joins import join_dimension, size_in_memory
from shoplake.operators.silver import customer_records, product_records


def gold_row_sources(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """(gold_table, customer_id, name, country, category, source_files) for every row of the three gold tables.

    All inputs are raw.  Files come once each, in binary order.
    """
    sent = customers.select("source_file").union(products.select("source_file")).union(sales.select("source_file")).where("source_file is not null").distinct()
    names = sent.select("source_file", F.monotonically_increasing_id().alias("file")).checkpoint()
    names_bytes = size_in_memory(names)

    def numbered(table: DataFrame) -> DataFrame:
        """The table with its files' numbers, which are shorter to shuffle, instead of their names."""
        return join_dimension(table, names, "source_file", "left", dim_bytes=names_bytes, hot_in=table).drop("source_file")

    customers, products, sales = numbered(customers), numbered(products), numbered(sales)
    buyers = customer_records(customers, "file").distinct()
    items = product_records(products, "file").distinct()
    dimensions = {"customer_id": buyers, "product_id": items}
    files = {key: rows.select(key, "file").distinct().checkpoint() for key, rows in dimensions.items()}
    sold = sales.where("sale_id is not null").select("customer_id", "product_id", "file").distinct()
    for key, held in files.items():  # sales that lack a clean row of either kind are in no gold row
        ids = held.select(key).distinct()
        sold = join_dimension(sold, ids, key, dim_bytes=size_in_memory(ids), hot_in=sales)
    sold = sold.select("customer_id", "product_id", "file").checkpoint()

    def behind(key: str, other: str) -> DataFrame:
        """Distinct (key, file) of an id's sales, of its own records and of what it was sold with."""
        met = join_dimension(sold.select(key, other).distinct(), files[other], other, dim_bytes=size_in_memory(files[other]), hot_in=sold)
        own = files[key].join(sold.select(key).distinct(), key, "left_semi")
        return sold.select(key, "file").union(met.select(key, "file")).union(own).distinct().checkpoint()

    def rows(table: str, found: DataFrame, key: str, *group: str) -> DataFrame:
        groups = dimensions[key].select(key, *[g for g in group if g != key]).distinct()
        named = join_dimension(groups.join(found, key), names, "file", "left", dim_bytes=names_bytes, hot_in=found)
        listed = named.groupBy(*group).agg(F.array_sort(F.collect_set("source_file")).alias("source_files"))
        missing = {c: F.lit(None).cast("long" if c == "customer_id" else "string") for c in GROUP_COLUMNS[1:] if c not in group}
        return listed.withColumns({"gold_table": F.lit(table), **missing}).select(*GROUP_COLUMNS, "source_files")

    of_buyers = behind("customer_id", "product_id")
    return (
        rows("client_activity", of_buyers, "customer_id", "customer_id", "name", "country")
        .union(rows("sales_by_country", of_buyers, "customer_id", "country"))
        .union(rows("top_products", behind("product_id", "customer_id"), "product_id", "name", "category"))
    )

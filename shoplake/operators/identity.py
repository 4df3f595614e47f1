"""Customer identity resolution: ids linked through shared valid e-mails.

Every id is tied to the smallest id with the same e-mail address, and the
connected components of these ties are the clusters, chains included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import EMAIL_PATTERN, fully_matches
from shoplake.operators.components import connected_components


def link_edges(customers_clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) pairs whose e-mail is valid."""
    return (
        customers_clean.where(F.col("email").isNotNull() & fully_matches(F.col("email"), EMAIL_PATTERN))
        .select("customer_id", "email")
        .distinct()
    )


def connected_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """(customer_id, cluster_id): the smallest id reachable through shared e-mails."""
    first = edges.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    linked = connected_components(edges.join(first, "email"), "customer_id", "first_id")
    labels = linked.select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"))
    return ids.select("customer_id").distinct().join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("cluster_id")
    )


def identity_clusters(customers_clean: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, cluster_size) for every id of the clean customers."""
    ids = customers_clean.select("customer_id").distinct()
    labels = connected_ids(link_edges(customers_clean), ids)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(
        "customer_id", "cluster_id", F.col("cluster_size").cast("long")
    )


def _one_slip(a: Column, b: Column) -> Column:
    """Whether one character added, missing or replaced, or two different neighbours swapped, turn ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b))


def mistyped_email_matches(customers_clean: DataFrame, name_slips: int = 2) -> DataFrame:
    """(customer_a, customer_b, email_a, email_b, name_distance): ids whose e-mails differ by one slip and whose names are nearly alike.

    Addresses one slip apart become equal when each loses one character or none.
    So every distinct address is sent to the hashes of these shorter forms, and
    only addresses that meet there are compared.  Ids that share an address are
    left out, and so are rows without a name or with a malformed address.
    """
    rows = customers_clean.where(F.col("name").isNotNull() & fully_matches(F.col("email"), EMAIL_PATTERN)).select("customer_id", "name", "email").distinct().checkpoint()
    at = F.sequence(F.lit(1), F.length("email"))
    without = F.transform(at, lambda i: F.xxhash64(F.concat(F.substring("email", F.lit(1), i - 1), F.substring("email", i + 1, F.length("email")))))
    forms = rows.select("email").distinct().select("email", F.explode(F.array_distinct(F.array_append(without, F.xxhash64("email")))).alias("form"))
    other = forms.select(F.col("email").alias("other"), "form")
    # An address has as many forms as characters, so a small table of addresses still makes forms too large to broadcast.
    near = forms.hint("merge").join(other, "form").where("email < other").select("email", "other").distinct().where(_one_slip(F.col("email"), F.col("other")))
    both_ways = near.union(near.select("other", "email"))

    a = rows.select(F.col("customer_id").alias("customer_a"), F.col("name").alias("_name_a"), F.col("email").alias("email_a"))
    b = rows.select(F.col("customer_id").alias("customer_b"), F.col("name").alias("_name_b"), F.col("email").alias("email_b"))
    met = a.join(both_ways.toDF("email_a", "email_b"), "email_a").join(b, "email_b").where("customer_a < customer_b")
    met = met.withColumn("name_distance", F.levenshtein("_name_a", "_name_b")).where(F.col("name_distance") <= name_slips)
    best = met.groupBy("customer_a", "customer_b").agg(F.min(F.struct("name_distance", "email_a", "email_b")).alias("_m"))
    held = rows.groupBy("customer_id").agg(F.collect_set("email").alias("emails"))
    for side in ("a", "b"):
        best = best.join(held.toDF(f"customer_{side}", f"_emails_{side}"), f"customer_{side}")
    return best.where(~F.arrays_overlap("_emails_a", "_emails_b")).select("customer_a", "customer_b", "_m.email_a", "_m.email_b", "_m.name_distance")

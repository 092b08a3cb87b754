"""Identity resolution: find accounts that belong to the same person or household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from tillstar.operators.components import connected_components
from tillstar.operators.skew import lookup
from tillstar.registry import job
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import stage

# Placeholder that the shop enters for customers without a phone number.
PLACEHOLDER_PHONE = "000-000-0000"


def cluster_linked_accounts(customers: DataFrame) -> DataFrame:
    """Return each customer's cluster ID (the smallest linked customer ID) and cluster size.

    Accounts are linked if any of their versions share an email (case-insensitive), phone or social
    security number. Each account links only to the smallest customer ID with that identifier, so
    the edge count is linear rather than quadratic, even for a value shared by millions.
    """
    identifiers = customers.selectExpr(
        "customer_id",
        f"""posexplode(array(lower(email), nullif(phone, '{PLACEHOLDER_PHONE}'), social_security_number))
            AS (kind, value)""",
    ).filter("value != ''")
    shared_identifiers = stage(
        identifiers.groupBy("kind", "value")
        .agg(expr("min(customer_id) AS parent"), expr("max(customer_id) AS greatest"))
        .filter("parent < greatest")
        .drop("greatest")
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"], "inner")
    components = connected_components(edges.selectExpr("customer_id AS node", "parent"))
    components = components.toDF("customer_id", "cluster_id")

    members = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    non_root_counts = components.groupBy("cluster_id").count()
    return lookup(
        members, non_root_counts, ["cluster_id"], keys_from=components
    ).selectExpr("customer_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size")


@job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by email, phone or social security number."""
    return cluster_linked_accounts(read_input(spark, data_dir, "stored_customers"))

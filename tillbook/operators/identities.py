"""Identity resolution: group customer IDs that share contact details, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import hash_token
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.shaping import aggregate_by
from tillbook.storage import materialize

TOKEN_COLUMNS = ("email_masked", "phone_masked")


def resolve_customer_identities(sales: DataFrame) -> DataFrame:
    """Group customers by shared contact tokens, returning each one's `group_id` (smallest ID) and `group_size`.

    Customers who share a token are linked to its smallest customer ID rather than pairwise, so the number
    of edges stays linear even when millions use the same placeholder address.
    """
    identified_sales = sales.filter(F.isnotnull("customer_id"))
    contacts = materialize(
        identified_sales.select("customer_id", *TOKEN_COLUMNS).distinct()
    )
    tokens = contacts.unpivot("customer_id", list(TOKEN_COLUMNS), "kind", "token")
    tokens = tokens.filter(F.col("token") != hash_token(F.lit("")))
    id_ranges = aggregate_by(
        tokens, ["kind", "token"], low=F.min("customer_id"), top=F.max("customer_id")
    )
    shared_tokens = materialize(
        id_ranges.filter(F.col("low") < F.col("top")).drop("top")
    )
    edges = lookup(tokens, shared_tokens, ["kind", "token"], "inner").select(
        F.col("customer_id").alias("high"), "low"
    )
    components = connected_components(
        edges.filter(F.col("high") > F.col("low")).distinct()
    )

    members = components.toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = (
        contacts.select("customer_id").distinct().join(members, "customer_id", "left")
    )
    customer_groups = customer_groups.withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    )
    return (
        lookup(customer_groups, group_sizes, ["group_id"])
        .fillna(1, ["group_size"])
        .select(*members.columns, "group_size")
    )

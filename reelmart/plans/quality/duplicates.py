"""Entity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import normalize_for_matching
from reelmart.operators.components import find_connected_components
from reelmart.operators.lookup import join_dimensions
from reelmart.schema import DIM_CUSTOMER
from reelmart.sources.scratch import materialize, release
from reelmart.warehouse import Source, Warehouse


def link_duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Transitively link accounts that match on any two of name, birth date and address.

    Each account gets its connected component's lowest key as ``person_key`` and its size as
    ``accounts``. Accounts with the same match key link to the lowest key among them rather than
    pairwise, so the edge count stays linear even when millions share a placeholder value.
    """
    customers = Warehouse.open(spark, source).table(DIM_CUSTOMER)
    normalized = customers.select(
        "customer_key",
        normalize_for_matching("name").alias("name"),
        F.expr("string(dob) AS dob"),
        normalize_for_matching("address").alias("address"),
    )
    match_attributes = materialize(normalized, "details")
    # The length prefix makes the boundary between name and address unambiguous.
    match_keys = match_attributes.selectExpr(
        "customer_key",
        """explode(array(concat('name+dob ', dob, ' ', name),
                         concat('dob+address ', dob, ' ', address),
                         concat('name+address ', length(name), ' ', name, address))) AS clue""",
    ).dropna()
    shared_keys = (
        match_keys.groupBy("clue")
        .agg(F.min("customer_key").alias("first_key"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_dimensions(match_keys, {"clue": shared_keys}, "customer_key")
    components = find_connected_components(edges, "customer_key", "first_key").toDF(
        "customer_key", "person_key"
    )
    release(match_attributes)

    resolved = (
        customers.select("customer_key")
        .join(components, "customer_key", "left")
        .withColumn("person_key", F.coalesce("person_key", "customer_key"))
    )
    dup_counts = components.groupBy("person_key").agg(
        F.count("*").alias("further_accounts")
    )
    return join_dimensions(
        resolved, {"person_key": dup_counts}, "customer_key", "left"
    ).selectExpr(
        "customer_key", "person_key", "1 + coalesce(further_accounts, 0) AS accounts"
    )

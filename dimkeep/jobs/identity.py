"""Entity resolution jobs that find and merge customers stored under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.concurrency import run_concurrently
from dimkeep.functions.customers import normalize_full_name, normalize_phone
from dimkeep.functions.text import normalize_text
from dimkeep.jobs.run import JobRun
from dimkeep.operators.components import connected_components
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.merge import build_golden_records
from dimkeep.operators.similarity import find_similar_texts
from dimkeep.operators.skew import salted_join
from dimkeep.plans.dimensions import CUSTOMER_COLUMNS
from dimkeep.sources.inputs import STORED_CUSTOMERS
from dimkeep.sources.scratch import materialize

MAX_NAME_EDIT_DISTANCE = 2
# An email or phone number shared by more customers than this is treated as a placeholder and ignored.
MAX_CUSTOMERS_PER_CONTACT = 20
ADDRESS_COLUMNS = (
    "cust_street_address",
    "cust_postal_code",
    "cust_city",
    "cust_state_province",
    "country_id",
)


def duplicate_customer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all stored customer pairs with the same country and postal code and names within edit distance 2.

    Matching runs on distinct names before joining back to customers, so duplicate names are compared
    only once.
    """
    blocking_keys = ["country_id", "cust_postal_code"]
    customers = (
        JobRun(spark, source_dir)
        .read(STORED_CUSTOMERS)
        .filter("cust_postal_code != ''")
    )
    name_expr = normalize_full_name("cust_first_name", "cust_last_name")
    customer_names = customers.selectExpr(
        *blocking_keys, f"{name_expr} AS text", "cust_id"
    )
    name_counts = materialize(
        aggregate(customer_names, [*blocking_keys, "text"], n_people="count(*)"),
        "names",
    )
    exact_matches = name_counts.filter("n_people > 1").selectExpr(
        *blocking_keys, "text", "text", "0"
    )
    matches = find_similar_texts(
        name_counts, blocking_keys, MAX_NAME_EDIT_DISTANCE
    ).union(exact_matches)

    left_matches = matches.join(
        customer_names.toDF(*blocking_keys, "left_text", "one_id"),
        [*blocking_keys, "left_text"],
    )
    right_customers = customer_names.toDF(*blocking_keys, "right_text", "other_id")
    pairs = salted_join(
        materialize(left_matches, "matches"),
        right_customers,
        [*blocking_keys, "right_text"],
        "inner",
    )
    return pairs.filter("distance > 0 OR one_id < other_id").selectExpr(
        "least(one_id, other_id) AS left_cust_id",
        "greatest(one_id, other_id) AS right_cust_id",
        "distance",
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster stored customers linked, directly or transitively, by a shared email or phone number.

    Returns every customer with ``cluster_id`` (the minimum id in its cluster) and ``n_members``.
    """
    customers = JobRun(spark, source_dir).read(STORED_CUSTOMERS)
    return _assign_clusters(customers, _cluster_linked_customers(customers))


def golden_customer_records(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge each cluster of linked customers into a golden record keyed by its minimum id.

    All address columns come from the most complete record. Every other column takes the first non-null
    value in order of record completeness. Writes and returns ``golden_customers``, and also writes
    ``customer_id_map``, which maps each old id to the surviving id.
    """
    run = JobRun(spark, source_dir, target_dir)
    customers = run.read(STORED_CUSTOMERS)
    clusters = _cluster_linked_customers(customers)
    merged = build_golden_records(
        customers.join(clusters, "cust_id"),
        "cluster_id",
        "cust_id",
        CUSTOMER_COLUMNS,
        ADDRESS_COLUMNS,
    )
    singletons = customers.join(clusters, "cust_id", "left_anti").selectExpr(
        "*", "1L AS n_members"
    )
    golden_records = singletons.unionByName(
        merged.drop("cust_id").withColumnRenamed("cluster_id", "cust_id")
    )
    id_map = _assign_clusters(customers, clusters).selectExpr(
        "cust_id AS old_cust_id", "cluster_id AS cust_id"
    )
    warehouse = run.warehouse
    saved_records, _ = run_concurrently(
        spark,
        lambda: warehouse.save("golden_customers", golden_records),
        lambda: warehouse.save("customer_id_map", id_map),
    )
    return saved_records


def build_contact_edges(customers: DataFrame) -> DataFrame:
    """For each shared email or phone number, build edges (``a``, ``b``) from the minimum customer id to the others."""
    contact_keys = f"array({normalize_text('cust_email')}, {normalize_phone('cust_main_phone_number')})"
    contacts = customers.selectExpr(
        "cust_id", f"posexplode({contact_keys}) AS (kind, key)"
    ).filter("key IS NOT NULL")
    # One row over the limit is enough to detect a placeholder. Spark applies the rank limit before the
    # shuffle, so a placeholder shared by millions of customers shuffles only a few rows per task.
    partition_clause = "PARTITION BY kind, key"
    ranked = contacts.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY cust_id) AS position"
    )
    edges = ranked.filter(f"position <= {MAX_CUSTOMERS_PER_CONTACT + 1}").selectExpr(
        f"min(cust_id) OVER ({partition_clause}) AS a",
        "cust_id AS b",
        f"count(*) OVER ({partition_clause}) AS n_holders",
    )
    return edges.filter(f"n_holders <= {MAX_CUSTOMERS_PER_CONTACT} AND a != b").drop(
        "n_holders"
    )


def _cluster_linked_customers(customers: DataFrame) -> DataFrame:
    """Return ``cust_id``, ``cluster_id`` and ``n_linked`` for customers with at least one contact edge."""
    return connected_components(build_contact_edges(customers)).toDF(
        "cust_id", "cluster_id", "n_linked"
    )


def _assign_clusters(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    return customers.join(clusters, "cust_id", "left").selectExpr(
        "cust_id",
        "coalesce(cluster_id, cust_id) AS cluster_id",
        "coalesce(n_linked, 1) AS n_members",
    )

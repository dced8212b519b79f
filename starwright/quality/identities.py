"""Identity resolution: find potential duplicates of the same person in the account dimension."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.jobs import job
from starwright.operators.components import connected_components
from starwright.operators.skew import join_lookup
from starwright.sources.extracts import Extracts

# Emails used by more accounts than this are treated as placeholders, which don't identify a person.
PLACEHOLDER_EMAIL_THRESHOLD = 20


def build_shared_email_edges(
    accounts: DataFrame, placeholder_holders: int
) -> DataFrame:
    """Link each account to the lowest account id sharing its email, connecting them without generating all pairs."""
    normalized_email = (
        f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}') AS email"
    )
    emails = accounts.selectExpr("account_id", normalized_email).filter("email <> ''")
    deduped = emails.distinct()
    email_stats = deduped.groupBy("email").agg(
        F.min("account_id").alias("first_holder"), F.count("*").alias("holders")
    )
    shared_emails = email_stats.filter(f"holders BETWEEN 2 AND {placeholder_holders}")
    edges = join_lookup(
        deduped,
        shared_emails,
        ["email"],
        "inner",
        condition="account_id <> first_holder",
        origin=emails,
    )
    return edges.select("account_id", "first_holder")


@job
def account_identity_clusters(
    spark: SparkSession,
    source: str,
    placeholder_holders: int = PLACEHOLDER_EMAIL_THRESHOLD,
) -> DataFrame:
    """Cluster accounts transitively linked by past or current emails; the lowest account id is the cluster id."""
    accounts = Extracts.at(spark, source).pooled("accounts")
    components = connected_components(
        build_shared_email_edges(accounts, placeholder_holders)
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    members = join_lookup(
        components, clusters, ["component"], "inner"
    ).withColumnRenamed("node", "account_id")
    return (
        accounts.select("account_id")
        .distinct()
        .join(members, "account_id", "left")
        .selectExpr(
            "account_id",
            "coalesce(lowest, account_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )

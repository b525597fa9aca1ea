"""Graph-based link analysis and risk propagation.

Clients are linked by a shared passport, a shared phone, or a card that has belonged to both clients' accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.graph import (
    connected_components,
    nearest_sources,
    shared_links,
)
from cardhouse.operators.joins import join_summary, union_all
from cardhouse.operators.ranking import bipartite_rank
from cardhouse.plans.fraud.holders import get_blacklisted_passports
from cardhouse.sources.dataset import TableSource, open_tables


def client_memberships(tables: TableSource) -> DataFrame:
    """Return edges from each client (`node`) to its potentially shared passport, phone and cards (`hub`)."""
    clients = tables.read(T.DIM_CLIENTS).withColumnRenamed("client_id", "node")
    owners = (
        tables.read(T.DIM_ACCOUNTS)
        .selectExpr("account_num", "client AS node")
        .join(clients, "node", "semi")
    )
    return union_all(
        [
            clients.where("passport_num != ''").selectExpr(
                "node", "'passport ' || passport_num AS hub"
            ),
            clients.where("phone != ''").selectExpr("node", "'phone ' || phone AS hub"),
            tables.read(T.DIM_CARDS_HIST)
            .join(owners, "account_num")
            .selectExpr("node", "'card ' || card_num AS hub"),
        ]
    )


def linked_client_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each client's connected component: its minimum client id, size and blacklisted member count."""
    tables = open_tables(spark, location)
    components = connected_components(shared_links(client_memberships(tables)))
    clients = _clients_with_blacklist_flag(tables).join(components, "node", "left")
    groups = clients.where("component IS NOT NULL").groupBy("component")
    group_stats = groups.agg(
        F.count("*").alias("members"), F.count_if("is_listed").alias("listed")
    )
    return join_summary(clients, group_stats, "component").selectExpr(
        "node AS client_id",
        "coalesce(component, node) AS group_id",
        "coalesce(members, 1) AS group_size",
        "coalesce(listed, bigint(is_listed)) AS listed_members",
    )


def blacklist_link_distance(spark: SparkSession, location: str) -> DataFrame:
    """Return clients connected to a blacklisted passport holder, with the shortest distance and nearest holder."""
    tables = open_tables(spark, location)
    nearest = nearest_sources(
        client_memberships(tables),
        _clients_with_blacklist_flag(tables).where("is_listed"),
    )
    return nearest.toDF("client_id", "distance", "nearest_listed")


def risk_propagation(
    spark: SparkSession, location: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate risk over the card-terminal graph, seeded by cards with confirmed fraud. Scores sum to 1."""
    transactions = (
        open_tables(spark, location)
        .read(T.FACT_TRANSACTIONS)
        .dropna(subset=["card_num", "terminal"])
    )
    edges = transactions.groupBy(
        F.col("card_num").alias("left"), F.col("terminal").alias("right")
    ).agg(F.count("*").alias("weight"), F.expr("count_if(fraud_label) > 0 AS is_seed"))
    return bipartite_rank(edges, iterations, damping).selectExpr(
        "IF(side = 'left', 'card', 'terminal') AS entity",
        "node AS business_key",
        "is_seed",
        "score",
    )


def _clients_with_blacklist_flag(tables: TableSource) -> DataFrame:
    clients = tables.read(T.DIM_CLIENTS).selectExpr(
        "client_id AS node", "passport_num AS passport"
    )
    blacklist = get_blacklisted_passports(tables).selectExpr(
        "passport", "true AS is_listed"
    )
    return join_summary(clients, blacklist, "passport").selectExpr(
        "node", "is_listed IS NOT NULL AS is_listed"
    )

"""Organisation-tree jobs: forest, ancestors, per-node station and device totals, JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators import hierarchy as hi
from playrank.sources.tables import read_table

# A station's team node has this prefix before the station id.
STATION_NODE_PREFIX = "ORG-"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "org_nodes")


def org_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reachable node's root, depth, path from the root and ordered children."""
    return hi.build_forest(_nodes(spark, data_dir))


def org_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with itself and all its ancestors, stopping at a missing parent or a repeat."""
    return hi.ancestors(_nodes(spark, data_dir))


def subtree_totals(nodes: DataFrame, stations: DataFrame, devices: DataFrame) -> DataFrame:
    """Per node: distinct stations in its subtree and the devices of those stations."""
    anc = hi.ancestors(nodes)
    st = stations.select("station_id", F.concat(F.lit(STATION_NODE_PREFIX), "station_id").alias("_node"))
    per_station = devices.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_devices"))
    placed = anc.join(st, anc["id"] == st["_node"]).select(F.col("ancestor").alias("node"), "station_id")
    placed = placed.join(per_station, "station_id", "left")
    totals = placed.groupBy("node").agg(
        F.count_distinct("station_id").alias("stations"), F.sum(F.coalesce("_devices", F.lit(0))).alias("devices"))
    return nodes.select("id").join(totals, nodes["id"] == totals["node"], "left").select(
        "id", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))


def org_subtree_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and devices in each organisation node's subtree."""
    return subtree_totals(_nodes(spark, data_dir), read_table(spark, data_dir, "stations"),
                          read_table(spark, data_dir, "devices"))


def org_tree_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON document per tree of the organisation forest."""
    nodes = _nodes(spark, data_dir)
    return hi.tree_documents(nodes, hi.build_forest(nodes))

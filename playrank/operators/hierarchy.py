"""Hierarchies held as parent links: forests, ancestor closure and nested JSON export.

Spark has no recursive row type, so trees are edge tables plus arrays. Walks towards the
root double in length with each join, so their number of steps is the logarithm of the
depth; JSON documents are put together level by level. Each step is checkpointed to keep
the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_links(nodes: DataFrame) -> DataFrame:
    """``id, parent`` where the parent is non-empty and is itself a node; roots have no row."""
    ids = nodes.select(F.col("id").alias("parent")).distinct()
    links = nodes.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != "")).select(
        "id", F.col("parent_id").alias("parent"))
    return links.join(ids, "parent").select("id", "parent")


def roots(nodes: DataFrame) -> DataFrame:
    """Nodes whose parent is null, empty or unknown."""
    return nodes.select("id").join(parent_links(nodes), "id", "left_anti")


def ordered_children(nodes: DataFrame) -> DataFrame:
    """``id, children``: direct children ordered by position, then id (unknown positions last)."""
    links = parent_links(nodes).join(nodes.select("id", "position"), "id")
    grouped = links.groupBy("parent").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").isNull().alias("_np"), F.col("position"),
                                             F.col("id")))).alias("_c"))
    return grouped.select(F.col("parent").alias("id"), F.transform("_c", lambda s: s["id"]).alias("children"))


def walks(nodes: DataFrame, max_depth: int | None = None) -> DataFrame:
    """``id, walk, looped``: each node and its ancestors from the node upwards, each once.

    Every step joins the walks with themselves and so doubles their length: a chain of 5,000 nodes takes 13
    steps. A walk has ended when it reaches a root or meets a node again (``looped``). With
    ``max_depth``, walks may stop once they are that many steps long.
    """
    found = nodes.select("id").join(parent_links(nodes), "id", "left").select(
        "id", F.array("id").alias("walk"), F.col("parent").alias("_next"), F.lit(False).alias("looped")).checkpoint(eager=True)
    length = 1
    while (max_depth is None or length <= max_depth) and not found.where("_next is not null").isEmpty():
        above = found.select(F.col("id").alias("_next"), F.col("walk").alias("_walk"), F.col("_next").alias("_after"),
                             F.col("looped").alias("_looped"))
        longer = found.where("_next is not null").drop("looped").join(above, "_next").withColumn(
            "_all", F.array_distinct(F.concat("walk", "_walk")))
        looped = F.col("_looped") | (F.size("_all") < F.size("walk") + F.size("_walk"))
        longer = longer.select("id", F.col("_all").alias("walk"), F.when(~looped, F.col("_after")).alias("_next"), looped.alias("looped"))
        found = found.where("_next is null").unionByName(longer).checkpoint(eager=True)
        length *= 2
    return found.select("id", "walk", "looped")


def build_forest(nodes: DataFrame) -> DataFrame:
    """Every node reachable from a root: ``id, root, depth, path, children``; nodes above which is a cycle are absent."""
    reached = walks(nodes).where("not looped")
    return reached.join(ordered_children(nodes), "id", "left").select(
        "id", F.element_at("walk", -1).alias("root"), (F.size("walk") - 1).alias("depth"), F.reverse("walk").alias("path"),
        F.coalesce("children", F.array().cast("array<string>")).alias("children"))


def ancestors(nodes: DataFrame, max_depth: int | None = None) -> DataFrame:
    """``id, ancestor, distance`` for each node and all its ancestors, itself at distance 0.

    A walk stops at a missing parent, at ``max_depth`` steps if given, or when the next node is
    already on its path, so nodes in a cycle list each member of the cycle once.
    """
    out = walks(nodes, max_depth).select("id", F.posexplode("walk").alias("distance", "ancestor"))
    return out.where(F.lit(max_depth is None) | (F.col("distance") <= F.lit(max_depth))).select("id", "ancestor", "distance")


def tree_documents(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """One nested JSON document per root: {"id", "name", "children": [...]} with ordered children.

    Documents are assembled bottom-up, one depth level per step: each node's text is
    its own fields followed by its children's finished texts in position, id order.
    """
    info = forest.select("id", "root", "depth").join(nodes.select("id", "name", "position"), "id")
    info = info.checkpoint(eager=True)
    max_depth = info.agg(F.max("depth")).first()[0]
    if max_depth is None:
        return info.select("root", F.lit(0).cast("bigint").alias("nodes"), F.lit("").alias("tree")).limit(0)
    links = parent_links(nodes)
    done = None
    for depth in range(max_depth, -1, -1):
        level = info.where(F.col("depth") == depth)
        if done is None:
            kids = level.select("id").limit(0).withColumn("_kids", F.lit(""))
        else:
            kids = done.join(links, "id").groupBy("parent").agg(
                F.array_sort(F.collect_list(F.struct(F.col("position").isNull().alias("_np"), "position", "id",
                                                     "doc"))).alias("_k")).select(
                F.col("parent").alias("id"), F.array_join(F.transform("_k", lambda s: s["doc"]), ",").alias("_kids"))
        # The node's own fields as a JSON object without its closing brace, then the children.
        own = F.to_json(F.struct("id", "name"), {"ignoreNullFields": "false"})
        doc = F.concat(F.expr("substring(_own, 1, length(_own) - 1)"),
                       F.lit(',"children":['), F.coalesce("_kids", F.lit("")), F.lit("]}"))
        cur = level.join(kids, "id", "left").withColumn("_own", own).select(
            "id", "position", doc.alias("doc")).checkpoint(eager=True)
        done = cur
    sizes = forest.groupBy("root").agg(F.count(F.lit(1)).alias("nodes"))
    return done.select(F.col("id").alias("root"), F.col("doc").alias("tree")).join(sizes, "root").select(
        "root", "nodes", "tree")

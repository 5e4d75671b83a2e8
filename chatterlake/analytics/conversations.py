"""Graph analytics for HN discussion threads and the X mention network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import extract_prefixed_words
from chatterlake.operators.components import connected_components
from chatterlake.operators.forest import resolve_roots, summarize_descendants
from chatterlake.operators.lookup import lookup
from chatterlake.operators.pagerank import pagerank
from chatterlake.silver.hn import deduplicate_items_by_id
from chatterlake.sources.scratch import materialize_with_count


def _materialize_items(items: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """Materialize the id, parent and ``columns`` of deduplicated items, and count the rows."""
    return materialize_with_count(
        deduplicate_items_by_id(items, "parent", *columns), "items"
    )


def _build_reply_forest(items: DataFrame, n_items: int) -> DataFrame:
    """Link items to parents that exist and have a lower id, which rules out cycles."""
    known_ids = items.selectExpr("id AS parent", "true AS is_known")
    joined = lookup(
        items, known_ids, ["parent"], "left", spread_by="id", max_per_key=n_items
    )
    forest = joined.withColumn(
        "parent", F.expr("IF(is_known AND parent < id, parent, NULL)")
    )
    return forest.withColumnRenamed("id", "node")


def find_thread_roots(items: DataFrame) -> DataFrame:
    """Find each item's thread root and depth. ``is_cut_off`` means the root has a parent id."""
    items, n_items = _materialize_items(items, "type")
    item_roots = resolve_roots(_build_reply_forest(items, n_items)).toDF(
        "id", "root_id", "depth"
    )
    root_attributes = items.selectExpr(
        "id AS root_id", "type AS root_type", "isnotnull(parent) is_cut_off"
    )
    enriched = lookup(
        item_roots, root_attributes, ["root_id"], spread_by="id", max_per_key=n_items
    )
    return enriched.select(*item_roots.columns, "root_type", "is_cut_off")


def aggregate_reply_subtrees(items: DataFrame) -> DataFrame:
    """Compute descendant count, subtree depth and latest reply time for each item with replies."""
    items, n_items = _materialize_items(items, "type", "time")
    subtree_stats = summarize_descendants(_build_reply_forest(items, n_items), "time")
    renamed = subtree_stats.withColumnsRenamed(
        {"node": "id", "max_value": "last_reply_time"}
    )
    return items.select("id", "type").join(renamed, "id")


def compute_author_pagerank(items: DataFrame) -> DataFrame:
    """Compute PageRank over edges from reply author to parent author, weighted by reply count."""
    items, n_items = _materialize_items(items, "by_user")
    authored_items = items.filter(F.col("by_user") != "")
    replies = authored_items.selectExpr("id", "parent", "by_user AS source")
    parent_authors = authored_items.selectExpr("id AS parent", "by_user AS target")
    edges = (
        lookup(replies, parent_authors, ["parent"], spread_by="id", max_per_key=n_items)
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(edges).toDF("username", "replies_received", "influence")


def find_mention_components(x_rows: DataFrame) -> DataFrame:
    """Find connected components of the undirected X mention graph, labeled by minimum username."""
    authored_rows = x_rows.filter(F.col("user_name") != "").withColumnRenamed(
        "user_name", "username"
    )
    users, n_users = materialize_with_count(
        authored_rows.select("username").distinct(), "users"
    )
    mentioned_user = F.explode(extract_prefixed_words(F.col("text"), "@"))
    mentions = authored_rows.select("username", mentioned_user).toDF(
        "author", "username"
    )
    edges = lookup(mentions.distinct(), users, ["username"], spread_by="author")
    members = connected_components(edges).toDF("username", "root")
    group_sizes = (
        members.groupBy("root").agg(F.count("*") + 1).toDF("group_name", "group_size")
    )
    user_groups = users.join(members, "username", "left").select(
        "username", F.coalesce("root", "username").alias("group_name")
    )
    enriched = lookup(
        user_groups,
        group_sizes,
        ["group_name"],
        "left",
        spread_by="username",
        max_per_key=n_users,
    )
    return enriched.fillna(1, ["group_size"]).select(
        "username", "group_name", "group_size"
    )

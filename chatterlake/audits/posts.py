"""Completeness, reconciliation and referential integrity checks for stored posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.quality import dq_score
from chatterlake.model import HN_PLATFORM, POST_SCHEMA, POST_KEY
from chatterlake.operators.keyed import last_per_key, filter_new_keys
from chatterlake.silver.posts import get_authored_posts, distinct_posts, from_raw
from chatterlake.sources.table import collect_run_days


def dq_by_partition(posts: DataFrame) -> DataFrame:
    """Compute null counts and the completeness score per run day and post type."""
    nullable_columns = {
        "null_authors": "author_username",
        "null_texts": "content_text",
        "null_scores": "score",
    }
    null_counts = [
        F.count_if(F.isnull(column)).alias(name)
        for name, column in nullable_columns.items()
    ]
    stats = posts.groupBy("run_day", "post_type").agg(
        F.count("*").alias("n_posts"), *null_counts
    )
    score = dq_score(
        F.col("n_posts") * len(POST_SCHEMA), sum(map(F.col, nullable_columns))
    )
    return stats.withColumn("dq_score", score)


def reconcile_posts(
    stored_posts: DataFrame, items: DataFrame, x_rows: DataFrame
) -> DataFrame:
    """Return mismatches between stored and raw posts for the run days in the raw data."""
    value_columns = [name for name in POST_SCHEMA if name != "post_id"]
    run_days = collect_run_days(items, x_rows)
    loaded_posts = stored_posts.filter(F.col("run_day").isin(run_days))
    old = loaded_posts.select(*POST_KEY, F.struct(value_columns).alias("old"))
    new = from_raw(items, x_rows).select(
        *POST_KEY, F.struct(value_columns).alias("new")
    )
    diff_columns = F.concat_ws(
        ",", *[F.when(F.expr(f"NOT old.{c} <=> new.{c}"), c) for c in value_columns]
    )
    status = (
        F.when(F.isnull("old"), "only_raw")
        .when(F.isnull("new"), "only_stored")
        .when(diff_columns != "", "different")
    )
    return (
        old.join(new, POST_KEY, "full")
        .withColumn("status", status)
        .dropna(subset="status")
        .withColumn(
            "differing_columns", F.when(F.col("status") == "different", diff_columns)
        )
        .drop("old", "new")
    )


def detect_score_drift(stored_posts: DataFrame, items: DataFrame) -> DataFrame:
    """Return posts whose stored score is null or differs from the latest fetched score."""
    scores = items.select("id", "seq", "score", "fetched_at").dropna(
        subset=["id", "score"]
    )
    latest_scores = last_per_key(scores, ["id"], "seq").selectExpr(
        "CAST(id AS string) AS post_id", "score AS latest_score", "fetched_at"
    )
    return (
        distinct_posts(stored_posts, "score")
        .selectExpr("post_id", "score AS stored_score")
        .join(latest_scores, "post_id")
        .filter("stored_score IS DISTINCT FROM latest_score")
        .withColumn("score_change", F.col("latest_score") - F.col("stored_score"))
        .select("post_id", "stored_score", "latest_score", "score_change", "fetched_at")
    )


def orphan_authors(
    posts: DataFrame, users: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return authors with no user record on their platform, flagging those with an HN profile."""
    author_key = ["platform", "author_username"]
    authors = (
        get_authored_posts(posts)
        .groupBy(*author_key)
        .agg(F.count("*").alias("n_posts"), F.max("created_at").alias("last_post_at"))
    )
    available_profiles = profiles.select(F.lit(HN_PLATFORM), "username", F.lit(True))
    return (
        filter_new_keys(
            authors, users.withColumnRenamed("username", "author_username"), author_key
        )
        .join(available_profiles.toDF(*author_key, "has_profile"), author_key, "left")
        .fillna(False, ["has_profile"])
    )

"""Audits of the users table: profile lookups, surrogate ids and change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.ids import surrogate_user_id
from chatterlake.model import HN_PLATFORM, X_PLATFORM
from chatterlake.operators.keyed import filter_new_keys
from chatterlake.silver import hn, x

# X user columns that a load can update, keyed by their name in the change feed.
_TRACKED_COLUMNS = {
    "followers": "followers_count",
    "verified": "is_verified",
    "created_at": "created_at",
}


def audit_profile_lookups(
    items: DataFrame, profiles: DataFrame, users: DataFrame
) -> DataFrame:
    """List the profile lookups for new HN authors per run day.

    A found profile takes one lookup; a missing one is retried on each run day its author appears.
    """
    authors = hn.deduplicate_valid_items(items, "by_user").selectExpr(
        "run_day", "by_user AS username"
    )
    daily_authors = authors.dropna().distinct()
    hn_users = users.filter(F.col("platform") == HN_PLATFORM)
    attempt = F.row_number().over(Window.partitionBy("username").orderBy("run_day"))
    return (
        filter_new_keys(daily_authors, hn_users, ["username"])
        .join(profiles.selectExpr("username", "true AS found"), "username", "left")
        .fillna(False, ["found"])
        .select("run_day", "username", "found", attempt.cast("bigint").alias("attempt"))
        .filter("attempt = 1 OR NOT found")
    )


def audit_surrogate_ids(
    users: DataFrame, profiles: DataFrame, x_rows: DataFrame
) -> DataFrame:
    """Return each known user's stable surrogate id and their stored id, if any."""
    null_id = F.lit(None)
    return (
        users.select("platform", "username", "user_id")
        .union(profiles.select(F.lit(HN_PLATFORM), "username", null_id))
        .union(
            x_rows.filter(F.col("user_name") != "").select(
                F.lit(X_PLATFORM), "user_name", null_id
            )
        )
        .groupBy("platform", "username")
        .agg(
            surrogate_user_id(F.col("platform"), F.col("username")).alias("user_id"),
            F.max("user_id").alias("stored_user_id"),
        )
    )


def detect_x_user_changes(users: DataFrame, x_rows: DataFrame) -> DataFrame:
    """Return X users that loading ``x_rows`` would insert or update, with old and new values."""
    values = F.struct(*_TRACKED_COLUMNS.values())
    old = users.filter(F.col("platform") == X_PLATFORM).select(
        "username", values.alias("old")
    )
    new = x.select_best_profiles(x_rows).select("username", values.alias("new"))
    any_nulled_sql = " OR ".join(
        f"old.{c} IS NOT NULL AND new.{c} IS NULL" for c in _TRACKED_COLUMNS.values()
    )
    return (
        new.join(old, "username", "left")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "username",
            "IF(old IS NULL, 'insert', 'update') AS change_type",
            *[
                f"{side}.{column} AS {side}_{name}"
                for name, column in _TRACKED_COLUMNS.items()
                for side in ("old", "new")
            ],
            f"{any_nulled_sql} AS lost_value",
        )
    )


def x_profile_history(x_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per username. ``valid_to`` is exclusive, or null if current."""
    user_window = Window.partitionBy("username").orderBy("run_day")
    profile = F.struct("followers_count", "is_verified")
    return (
        x.select_best_profiles(x_rows, per=["run_day"])
        .withColumn("is_new", ~profile.eqNullSafe(F.lag(profile).over(user_window)))
        .filter("is_new")
        .select(
            "username",
            F.col("run_day").alias("valid_from"),
            F.lead("run_day").over(user_window).alias("valid_to"),
            "followers_count",
            "is_verified",
        )
    )

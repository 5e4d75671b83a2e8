"""Transform raw Hacker News items into posts and users.

Items have the columns of :data:`~chatterlake.model.HN_ITEM_SCHEMA`, a ``run_day``, and their
arrival order in ``seq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.bronze.hn import is_in_scope
from chatterlake.functions.ids import surrogate_user_id
from chatterlake.functions.text import WHITESPACE_PATTERN, html_to_text, null_if_empty
from chatterlake.functions.times import (
    day_path,
    epoch_to_utc,
    is_valid_epoch,
    format_iso_timestamp,
)
from chatterlake.model import HN_PLATFORM
from chatterlake.operators.keyed import first_per_key, filter_new_keys
from chatterlake.sources.hn_api import ProfileLookup

ITEM_KEY = ["run_day", "id"]

# Case-insensitive "ask hn:" after optional whitespace. The Kelvin sign also lowercases to "k".
_ASK_TITLE_PATTERN = rf"\A{WHITESPACE_PATTERN}*+(?i)as[k\N{{KELVIN SIGN}}] hn:"


def post_type() -> Column:
    """Derive the post type, detecting Ask HN posts by title since the API labels them stories."""
    is_ask_hn = (F.col("type") == "story") & F.col("title").rlike(_ASK_TITLE_PATTERN)
    return F.when(is_ask_hn, "ask").otherwise(F.coalesce("type", F.lit("unknown")))


def add_content_columns(items: DataFrame) -> DataFrame:
    """Add ``clean_text`` and ``content_text``, which uses the raw title if there is no text."""
    content = F.when(F.col("text") != "", F.col("clean_text"))
    return items.withColumn("clean_text", html_to_text(F.col("text"))).withColumn(
        "content_text", content.otherwise(null_if_empty(F.col("title")))
    )


def conform(items: DataFrame) -> DataFrame:
    """Return the cleaned columns of every item, unfiltered, for inspection."""
    created_at = epoch_to_utc(F.col("time"))
    return add_content_columns(items).select(
        "seq",
        "clean_text",
        "content_text",
        post_type().alias("post_type"),
        format_iso_timestamp(created_at).alias("created_iso"),
        day_path(created_at).alias("day_path"),
    )


def is_valid() -> Column:
    """Return whether an item has an id and is in scope for its run day."""
    return F.col("id").isNotNull() & is_in_scope(
        F.col("time"), F.col("type"), F.col("run_day")
    )


def filter_valid_items(items: DataFrame, *columns: str) -> DataFrame:
    """Select the key, ``seq`` and ``columns`` of valid items, including duplicates."""
    return items.filter(is_valid()).select(*ITEM_KEY, "seq", *columns)


def deduplicate_valid_items(items: DataFrame, *columns: str) -> DataFrame:
    """Return the first row from :func:`filter_valid_items` for each id and run day."""
    return first_per_key(filter_valid_items(items, *columns), ITEM_KEY, "seq")


def deduplicate_items_by_id(items: DataFrame, *columns: str) -> DataFrame:
    """Return each ``id`` with its first fetched ``columns``, ignoring run day, time and type."""
    items_with_id = items.dropna(subset="id").select("id", "seq", *columns)
    return first_per_key(items_with_id, ["id"], "seq").drop("seq")


def to_posts(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Map valid items to the posts schema, followed by any ``extra_columns``."""
    return add_content_columns(items).select(
        "run_day",
        F.col("id").cast("string").alias("post_id"),
        F.col("by_user").alias("author_username"),
        "content_text",
        epoch_to_utc(F.col("time")).alias("created_at"),
        post_type().alias("post_type"),
        "score",
        *extra_columns,
    )


def posts(items: DataFrame) -> DataFrame:
    """Return one cleaned post per id and run day, deduplicating before text is cleaned."""
    return to_posts(
        deduplicate_valid_items(
            items, "time", "type", "by_user", "title", "text", "score"
        )
    )


def find_new_authors(items: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Return the distinct authors, as ``username``, that are not yet stored as HN users."""
    authors = items.select(F.col("by_user").alias("username")).dropna().distinct()
    return filter_new_keys(
        authors, stored_users.filter(F.col("platform") == HN_PLATFORM), ["username"]
    )


def to_users(profiles: DataFrame) -> DataFrame:
    """Map profiles to the users schema."""
    return profiles.select(
        "username",
        surrogate_user_id(F.lit(HN_PLATFORM), F.col("username")).alias("user_id"),
        F.lit(HN_PLATFORM).alias("platform"),
        F.col("karma").alias("karma_score"),
        F.lit(None).cast("boolean").alias("is_verified"),
        epoch_to_utc(F.col("created")).alias("created_at"),
        F.lit(None).cast("bigint").alias("followers_count"),
    )


def new_users(
    items: DataFrame, stored_users: DataFrame, look_up: ProfileLookup
) -> DataFrame:
    """Look up the authors of ``items`` that are not yet stored, and return them as users.

    A profile with an invalid creation time is treated as a failed lookup.
    """
    profiles = look_up(find_new_authors(items, stored_users))
    return to_users(
        profiles.filter(F.isnull("created") | is_valid_epoch(F.col("created")))
    )

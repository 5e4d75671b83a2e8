"""Constants, allowed values and schemas shared by all layers of the data lake."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Platform names used in the users table, and source names used in raw folder paths.
HN_PLATFORM, X_PLATFORM = "HackerNews", "X"
HN_SOURCE, X_SOURCE = "hackernews", "twitter"

# Post types per platform. Posts have no platform column; it is inferred from the post type.
HN_POST_TYPES = ("story", "ask", "comment", "job", "poll")
X_POST_TYPES = ("tweet", "retweet")

# Item ids or CSV rows per chunk, and rows per leaderboard.
CHUNK_SIZE = 1000
LEADERBOARD_SIZE = 10

HN_ITEM_SCHEMA: Columns = {
    "id": "bigint",
    "time": "bigint",
    "type": "string",
    "by_user": "string",
    "title": "string",
    "text": "string",
    "score": "bigint",
}

X_ROW_SCHEMA: Columns = {
    "user_name": "string",
    "user_created": "string",
    "user_followers": "string",
    "user_verified": "string",
    "date": "string",
    "text": "string",
    "is_retweet": "string",
}

POST_SCHEMA: Columns = {
    "post_id": "string",
    "author_username": "string",
    "content_text": "string",
    "created_at": "timestamp",
    "post_type": "string",
    "score": "bigint",
}
POST_KEY = ["run_day", "post_id"]

USER_SCHEMA: Columns = {
    "username": "string",
    "user_id": "string",
    "platform": "string",
    "karma_score": "bigint",
    "is_verified": "boolean",
    "created_at": "timestamp",
    "followers_count": "bigint",
}
USER_KEY = ["username", "platform"]

CHUNK_DELIVERY_SCHEMA: Columns = {
    "delivery_id": "bigint",
    "batch_id": "bigint",
    "source": "string",
    "run_day": "date",
    "chunk_index": "bigint",
    "arrived_at": "timestamp",
    "body": "string",
}
CHUNK_KEY = ["batch_id", "chunk_index"]


def to_ddl(columns: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

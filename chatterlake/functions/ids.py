"""Deterministic, content-based identifiers that are stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash_id(*columns: Column) -> Column:
    """Return the hex SHA-256 of the raw values joined by ``|``, treating nulls as empty strings."""
    return F.sha2(F.array_join(F.array(*columns), "|", ""), 256)


def surrogate_user_id(platform: Column, username: Column) -> Column:
    """Derive a UUID-formatted surrogate key from only the platform and exact username."""
    digest = content_hash_id(platform, username)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )

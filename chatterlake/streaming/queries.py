"""Queries that run the streaming jobs by replaying a snapshot directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from chatterlake.sources.snapshot import SNAPSHOT_DAY, Snapshot
from chatterlake.streaming.activity import AuthorSessions, QuickReplies
from chatterlake.streaming.landing import BatchCompletion, ChunkLanding
from chatterlake.streaming.metrics import ContentCounts, TopStories

# Replaying copies the table, so drop these large columns for jobs that do not use them.
_LARGE_COLUMNS = ("text", "url", "body")

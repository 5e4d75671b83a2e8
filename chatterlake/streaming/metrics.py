"""Streaming jobs that maintain live content counts and a leaderboard from HN items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.times import epoch_to_utc, is_valid_epoch, utc_day
from chatterlake.gold.metrics import content_tallies, score_content_tallies
from chatterlake.gold.tables import CONTENT_COUNTS
from chatterlake.model import LEADERBOARD_SIZE, POST_KEY
from chatterlake.operators.keyed import last_per_key
from chatterlake.operators.ranking import top_k
from chatterlake.silver import hn
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import Table
from chatterlake.streaming.job import (
    Batch,
    StreamJob,
    get_first_arrivals,
    add_new_key_markers,
)

_COUNTS_SCHEMA = {
    "date": "date",
    "post_type": "string",
    "count": "bigint",
    "nulls": "bigint",
    "epoch": "bigint",
}
_STORY_SCHEMA = {"post_id": "string", "title": "string", "score": "bigint"}


class ContentCounts(StreamJob):
    """Maintains daily HN counts from per-batch partial aggregates, without rereading posts."""

    name = "content_counts"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.tallies = Table(self.folder / "tallies", _COUNTS_SCHEMA, ["date", "epoch"])
        self.counts = Table(self.folder / "counts", CONTENT_COUNTS.columns, ["date"])

    def changes(self, items_df: DataFrame) -> DataFrame:
        posts_df = hn.to_posts(items_df.filter(hn.is_valid()), "seq")
        # Scoring only checks whether the content is null, so the text need not be kept in state.
        stripped_df = posts_df.withColumn(
            "content_text", F.when(F.isnotnull("content_text"), "")
        )
        return add_new_key_markers(stripped_df, POST_KEY)

    def settle(self, changes_df: DataFrame) -> DataFrame:
        return get_first_arrivals(changes_df, POST_KEY, "seq")

    def apply(self, batch: Batch) -> None:
        write_result = batch.write(self.tallies, content_tallies(batch.rows))
        date_partitions = {
            partition.partition("/")[0] for partition in write_result.partitions
        }
        totals_df = (
            self.tallies.read(date_partitions)
            .groupBy("date", "post_type")
            .agg(F.sum("count").alias("count"), F.sum("nulls").alias("nulls"))
        )
        self.counts.replace(score_content_tallies(totals_df), regroup=False)

    def result(self) -> DataFrame:
        return self.counts.read()


class TopStories(StreamJob):
    """Maintains each day's top ten stories by latest score, regardless of arrival order.

    An update may lower a score, move a story to another day or make it ineligible, so storing only
    the top ten is not enough. All candidates are kept per day, and only updated days are reranked.
    """

    name = "top_stories"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        entry_schema = {
            "date": "date",
            **_STORY_SCHEMA,
            "seq": "bigint",
            "competes": "boolean",
        }
        self.entries = Table(self.folder / "entries", entry_schema, ["date"])
        leaderboard_schema = {
            "date": "date",
            "rank_position": "bigint",
            **_STORY_SCHEMA,
        }
        self.leaderboard = Table(
            self.folder / "leaderboard", leaderboard_schema, ["date"]
        )

    def changes(self, items_df: DataFrame) -> DataFrame:
        story_day = F.when(
            hn.post_type() == "story", utc_day(epoch_to_utc(F.col("time")))
        )
        scored_df = (
            items_df.dropna(subset=["id", "score"])
            .filter(is_valid_epoch(F.col("time")))
            .withColumn("post_id", F.col("id").cast("string"))
            .select(*_STORY_SCHEMA, "seq", story_day.alias("story_day"))
        )
        latest_df = last_per_key(
            scored_df, ["post_id"], "seq", F.collect_set("story_day").alias("days")
        )
        entries_df = latest_df.withColumn("date", F.explode("days"))
        return entries_df.selectExpr(
            "date", *_STORY_SCHEMA, "seq", "story_day <=> date AS competes"
        )

    def apply(self, batch: Batch) -> None:
        date_partitions = self.entries.append(batch.rows).partitions
        eligible_df = last_per_key(
            self.entries.read(date_partitions), ["date", "post_id"], "seq"
        ).filter("competes")
        top_df = top_k(
            eligible_df, ["date"], [F.desc("score"), "post_id"], LEADERBOARD_SIZE
        )
        self.leaderboard.replace(top_df, date_partitions, regroup=False)

    def result(self) -> DataFrame:
        return self.leaderboard.read()

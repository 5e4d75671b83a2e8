"""Entry points that fit each model on a snapshot folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chatterlake.learning import segments
from chatterlake.learning.popularity import PopularityModel
from chatterlake.learning.topics import compute_topic_shares
from chatterlake.learning.volume import compute_hourly_baseline
from chatterlake.sources.scratch import materialize
from chatterlake.sources.snapshot import SNAPSHOT_DAY, Snapshot

HOLD_OUT_FROM = SNAPSHOT_DAY - dt.timedelta(days=1)


def learn_story_popularity(
    spark: SparkSession, folder: str, hold_out_from: dt.date = HOLD_OUT_FROM
) -> DataFrame:
    """Train on stories before ``hold_out_from`` and predict the held-out stories' popularity."""
    snapshot = Snapshot(spark, folder)
    model = PopularityModel(snapshot.new_lake())
    model.learn(snapshot["hn_items"], hold_out_from)
    return model.held_out.read()


def learn_author_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster HN authors into five segments and return each author's assignment."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    activity = materialize(
        segments.compute_author_activity(snapshot["stored_posts"]), "activity"
    )
    segments.fit_segments(lake, activity)
    return segments.assign_segments(lake, activity)


def learn_hourly_volume_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an hourly volume baseline per HN post type and flag outages and spikes."""
    return compute_hourly_baseline(Snapshot(spark, folder)["stored_posts"])


def learn_post_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model on the stored posts and return topic shares per day and platform."""
    snapshot = Snapshot(spark, folder)
    return compute_topic_shares(snapshot.new_lake(), snapshot["stored_posts"])

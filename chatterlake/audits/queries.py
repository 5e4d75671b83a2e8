"""Entry points for running audits against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.audits import posts, raw, users
from chatterlake.audits.quarantine import quarantine_rejected_rows
from chatterlake.sources.snapshot import Snapshot


def raw_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected raw rows and list them with their rejection reason."""
    snapshot = Snapshot(spark, folder)
    return quarantine_rejected_rows(
        snapshot.new_lake(), snapshot["hn_items"], snapshot["x_rows"]
    )


def raw_column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of each raw column per source and run day."""
    snapshot = Snapshot(spark, folder)
    return raw.compute_column_completeness(snapshot["hn_items"], snapshot["x_rows"])


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag between event date and run day for raw rows."""
    snapshot = Snapshot(spark, folder)
    return raw.count_late_arrivals(snapshot["hn_items"], snapshot["x_rows"])


def hn_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the ranges of item ids that were never fetched."""
    return raw.id_gaps(Snapshot(spark, folder)["hn_items"])


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in delivered chunks to detect schema drift."""
    return raw.detect_schema_drift(Snapshot(spark, folder)["landed_chunks"])


def run_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that pass each stage, per source and run day."""
    snapshot = Snapshot(spark, folder)
    return raw.count_rows_by_stage(
        snapshot["hn_items"], snapshot["x_rows"], snapshot["stored_posts"]
    )


def posts_dq_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored posts' completeness per run day and type."""
    return posts.dq_by_partition(Snapshot(spark, folder)["stored_posts"])


def raw_stored_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored posts against the raw data and list the mismatches."""
    snapshot = Snapshot(spark, folder)
    return posts.reconcile_posts(
        snapshot["stored_posts"], snapshot["hn_items"], snapshot["x_rows"]
    )


def hn_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored HN posts whose score is out of date."""
    snapshot = Snapshot(spark, folder)
    return posts.detect_score_drift(snapshot["stored_posts"], snapshot["hn_items"])


def orphan_authors(spark: SparkSession, folder: str) -> DataFrame:
    """List the authors of stored posts who are missing from the users table."""
    snapshot = Snapshot(spark, folder)
    return posts.orphan_authors(
        snapshot["stored_posts"], snapshot["stored_users"], snapshot["hn_profiles"]
    )


def hn_profile_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """List the profile lookups required for each run day, including retries."""
    snapshot = Snapshot(spark, folder)
    return users.audit_profile_lookups(
        snapshot["hn_items"], snapshot["hn_profiles"], snapshot["stored_users"]
    )


def user_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map every known user and their stored id to a stable surrogate id."""
    snapshot = Snapshot(spark, folder)
    return users.audit_surrogate_ids(
        snapshot["stored_users"], snapshot["hn_profiles"], snapshot["x_rows"]
    )


def x_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed for an upsert of raw X rows into the users table."""
    snapshot = Snapshot(spark, folder)
    return users.detect_x_user_changes(snapshot["stored_users"], snapshot["x_rows"])


def x_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each X user's SCD Type 2 profile history from the raw loads."""
    return users.x_profile_history(Snapshot(spark, folder)["x_rows"])

"""Raw data profiling and row counts by pipeline stage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.quality import dq_score
from chatterlake.functions.records import fields, json_records, json_type
from chatterlake.functions.text import null_if_empty
from chatterlake.functions.times import days_before, parse_x_time
from chatterlake.model import (
    CHUNK_KEY,
    HN_ITEM_SCHEMA,
    HN_SOURCE,
    POST_KEY,
    X_ROW_SCHEMA,
    X_SOURCE,
    Columns,
)
from chatterlake.operators.gaps import integer_gaps
from chatterlake.operators.keyed import first_per_key, last_per_key
from chatterlake.silver import hn, x

_LOAD_KEY = ["source", "run_day"]


def union_sources(hn_df: DataFrame, x_df: DataFrame) -> DataFrame:
    """Union HN and X DataFrames with matching columns, prepending a ``source`` column."""
    labeled_hn = hn_df.select(F.lit(HN_SOURCE).alias("source"), "*")
    return labeled_hn.unionByName(x_df.select(F.lit(X_SOURCE).alias("source"), "*"))


def compute_column_completeness(items: DataFrame, x_rows: DataFrame) -> DataFrame:
    """Count nulls and empty strings per source, run day and column."""
    return union_sources(
        _compute_completeness(items, HN_ITEM_SCHEMA),
        _compute_completeness(x_rows, X_ROW_SCHEMA),
    )


def _compute_completeness(df: DataFrame, columns: Columns) -> DataFrame:
    def build_column_stats(name: str) -> Column:
        is_empty = F.col(name) == "" if columns[name] == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(is_empty).alias("n_empty"),
        )

    return (
        df.groupBy("run_day")
        .agg(F.array(*map(build_column_stats, columns)).alias("tallies"))
        .select("run_day", F.inline("tallies"))
        .withColumn("dq_score", dq_score(F.col("n_rows"), F.col("n_null")))
    )


def count_late_arrivals(items: DataFrame, x_rows: DataFrame) -> DataFrame:
    """Count each load's rows by lateness, with the lag in days from event date to run day."""
    hn_lag = days_before(F.col("run_day"), F.col("time"))
    x_lag = F.datediff("run_day", parse_x_time(F.col("date")))
    lags = union_sources(
        items.select("run_day", hn_lag.alias("lag")),
        x_rows.select("run_day", x_lag.alias("lag")),
    )
    lag = F.col("lag")
    lateness = F.when(lag < 0, "early").when(lag == 0, "on_day").when(lag > 0, "late")
    return lags.groupBy(
        *_LOAD_KEY, lateness.otherwise("undated").alias("lateness")
    ).agg(
        F.count("*").alias("n_rows"),
        F.max(lag).alias("max_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
    )


def id_gaps(items: DataFrame) -> DataFrame:
    """Return the ranges of item ids that were never fetched."""
    gaps = integer_gaps(items, "id")
    return gaps.withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)


def detect_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Profile top-level fields and JSON types per source and run day, with first-seen dates."""
    chunks = last_per_key(deliveries.drop("arrived_at"), CHUNK_KEY, "delivery_id")
    records = chunks.select(*_LOAD_KEY, json_records(F.col("body")).alias("records"))
    field_window = Window.partitionBy("source", "field_name", "json_type")
    return (
        records.select(*_LOAD_KEY, F.explode("records").alias("record"))
        .select(
            *_LOAD_KEY, F.explode(fields(F.col("record"))).alias("field_name", "value")
        )
        .groupBy(*_LOAD_KEY, "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("n_records"))
        .withColumn("first_run_day", F.min("run_day").over(field_window))
    )


def count_rows_by_stage(
    items: DataFrame, x_rows: DataFrame, stored_posts: DataFrame
) -> DataFrame:
    """Count rows per source and run day at each stage from raw to merged, scanning inputs once.

    Invalid rows get a null ``post_id``, so they form a single group per source and run day.
    """
    hn_id = F.when(hn.is_valid(), F.col("id").cast("string")).alias("post_id")
    x_id = F.when(parse_x_time(F.col("date")).isNotNull(), x.post_id()).alias("post_id")
    raw = union_sources(
        items.select("run_day", hn_id, "seq", F.col("by_user").alias("author")),
        x_rows.select("run_day", x_id, "seq", F.col("user_name").alias("author")),
    )
    deduplicated = first_per_key(
        raw, [*_LOAD_KEY, "post_id"], "seq", F.count("*").alias("copies")
    )
    stored_keys = stored_posts.select(*POST_KEY, F.lit(True).alias("is_stored"))
    is_valid = F.isnotnull("post_id")
    return (
        deduplicated.join(stored_keys, POST_KEY, "left")
        .groupBy(*_LOAD_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.when(is_valid, F.col("copies")).otherwise(0)).alias("valid_rows"),
            F.count("post_id").alias("staged_posts"),
            F.count_if(is_valid & F.isnull("is_stored")).alias("added_posts"),
            F.count_distinct(F.when(is_valid, null_if_empty(F.col("author")))).alias(
                "n_authors"
            ),
        )
    )

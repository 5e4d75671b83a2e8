"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm import queries
from chatterlake.llm.boilerplate import remove_boilerplate
from chatterlake.llm.frames import unpack_row_struct, pack_row_struct, store
from chatterlake.llm.mixing import emit_copies
from chatterlake.llm.near_duplicates import drop_near_duplicates
from chatterlake.sources.scratch import discard


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Texts are scored without truncation, and null text is treated as empty. Documents scoring
    exactly at the threshold are kept, and duplicate rows get the same prediction.
    """
    scored_df = queries.add_quality_scores(
        _to_working_schema(docs), queries.read_table(spark, sf_dir, "labels")
    )
    return _restore_schema(scored_df.filter("predicted = 1"), docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents left blank as a result.

    Identical texts count as one page, so they are left for the next stage to deduplicate. Null and
    blank texts pass through unchanged. ``n_chars`` is recomputed from the cleaned text.
    """
    cleaned_df = remove_boilerplate(_to_working_schema(docs), F.col("source"))
    is_all_boilerplate = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    filtered_df = _restore_schema(cleaned_df.filter(~is_all_boilerplate), docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest ID.

    Duplicate rows collapse to one. Documents with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights; copies keep the original ID.

    Null sources are grouped as one source, and null text counts as zero words. Texts are never
    truncated, and duplicate rows are counted individually.
    """
    return _restore_schema(
        emit_copies(queries.with_copies(_to_working_schema(docs))), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return each piece's ``ids`` and sequence position.

    Null text is treated as empty, and long texts are split into multiple pieces. Ties in piece
    length are broken deterministically by ID and content.
    """
    packed_df = queries.assign_sequence_positions(queries.build_token_pieces(docs))
    return packed_df.select(
        *[name for name in packed_df.columns if name != "ids"], "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for name, stage in intermediate_stages:
        output_df, _ = store(stage(spark, docs, sf_dir), name)
        discard(docs)
        docs = output_df
    return last_stage(spark, docs, sf_dir)


def _to_working_schema(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row, minus text, to avoid name conflicts."""
    working_df = pack_row_struct(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    return working_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def _restore_schema(working_df: DataFrame, docs: DataFrame) -> DataFrame:
    return unpack_row_struct(working_df, {"text": F.col("text")}).toDF(*docs.columns)

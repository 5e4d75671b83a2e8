"""Corpus jobs with their production settings, run on a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.text import link_host
from chatterlake.llm import mixing, multi_index, quality, warc
from chatterlake.llm.boilerplate import remove_boilerplate
from chatterlake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from chatterlake.llm.packing import pack_best_fit
from chatterlake.llm.page_templates import extract_main_text
from chatterlake.llm.repeats import remove_repeats
from chatterlake.llm.tokens import tokenize_into_pieces
from chatterlake.session import configure
from chatterlake.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def add_quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the labels outside the holdout set and score all documents."""
    model = quality.train_quality_model(documents, labels.filter(~is_held_out()))
    return quality.score_quality(documents, model)


def with_copies(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and at most 2x upsampling."""
    return mixing.plan_mix(
        documents, mixing.cyclic_weights([3, 1, 2]), total_ratio=1.5, max_rate=2
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(documents, tokenizer_path, max_length=SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def assign_sequence_positions(pieces: DataFrame) -> DataFrame:
    """Pack the output of :func:`build_token_pieces` into sequences deterministically."""
    return pack_best_fit(pieces, SEQUENCE_TOKENS, ties=["doc_id", "piece", "ids_crc32"])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that repeat across many pages of its source."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents, F.col("source"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on 80% of the labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = add_quality_scores(documents.select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the training mix and count the words that each document contributes."""
    row_id = F.monotonically_increasing_id().alias("place")
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text", row_id
    )
    metadata_cols = ["doc_id", "size", "source_size", "target"]
    return (
        mixing.emit_copies(with_copies(documents), list_untaken=True)
        .groupBy("place", "source", *metadata_cols)
        .agg(F.count("copy").alias("copies"))
        .selectExpr(*metadata_cols, "size * copies AS taken", "source", "copies")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and bin-pack their pieces into as few sequences as possible."""
    return assign_sequence_positions(
        build_token_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams."""
    documents = read_table(spark, folder, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(shingle_words=2))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    pages = read_table(spark, folder, "pages")
    files = warc.write_archives(pages, create_scratch_folder(spark, "warc").uri)
    fields = F.col("fields")
    return warc.read_archives(files).select(
        fields["page-id"].cast("bigint").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
        "target_uri",
        "error",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of each vector whose id is divisible by 20."""
    vectors = multi_index.select_valid_vectors(read_table(spark, folder, "embeddings"))
    return multi_index.find_nearest_neighbours(
        vectors, F.col("id") % 20 == 0, N_NEIGHBOURS
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and return per-document statistics."""
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    documents = read_table(spark, folder, "documents").select("doc_id", "text", n_bytes)
    return remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using the template inferred for its host."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, link_host(F.col("url")))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )

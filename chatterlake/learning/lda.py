"""Latent Dirichlet allocation (LDA) fitted by expectation maximisation over document blocks.

The initialisation, updates and resulting model match MLlib's ``em`` optimizer. However, MLlib
shuffles a document's topic counts to each of its terms in every iteration. Here they stay with the
document, and only per-term counts are shuffled, whose size is bounded by the vocabulary.

Functions that run on executors are nested so that they are pickled by value and executors do not
need this package installed.
"""

import json
import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterlake.sources.scratch import create_scratch_folder

MODEL_CLASS = "org.apache.spark.ml.clustering.LocalLDAModel"

# Shape of the gamma distribution from which MLlib draws the initial weights for inference.
GAMMA_SHAPE = 100.0

# Small enough for a block's working arrays to fit in the CPU cache.
_ENTRIES_PER_BLOCK = 16_384
_PASSES_PER_CHECKPOINT = 15


def fit_topic_counts(
    vectors: DataFrame,
    n_features: int,
    n_topics: int,
    *,
    n_passes: int,
    doc_concentration: float,
    topic_concentration: float,
    seed: int,
) -> np.ndarray:
    """Fit the topic-term count matrix on the sparse ``features`` column.

    The random initialisation depends on ``seed`` and on the partitioning and order of the rows.
    """
    state = _blocks(vectors)
    n_partitions = state.getNumPartitions()
    doc_prior = doc_concentration - 1
    term_prior = topic_concentration - 1

    def m_step(
        partition_id: int, assignments: Iterable[tuple[dict, np.ndarray]]
    ) -> Iterator[tuple]:
        """Split entry weights by topic probability. Yield updated blocks, then term count shards."""
        counts = np.zeros((n_features, n_topics))
        for block, probs in assignments:
            probs *= block["weights"][block["weight_codes"]] / probs.sum(axis=0)
            codes, sizes = block["term_codes"].astype(np.intp), block["sizes"]
            counts[block["terms"]] += np.array(
                [np.bincount(codes, row) for row in probs]
            ).T
            yield partition_id, block | {
                "topics": np.add.reduceat(probs, sizes.cumsum() - sizes, axis=1)
            }
        active_terms = np.flatnonzero(counts.any(axis=1))
        for shard in np.unique(active_terms % n_partitions).tolist():
            terms = active_terms[active_terms % n_partitions == shard]
            yield partition_id, {
                "shard": shard,
                "terms": terms,
                "counts": counts[terms],
            }

    def random_init(
        partition_id: int, items: Iterable[tuple]
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Draw initial topic weights, reproducing ``java.util.Random`` so seeds match MLlib."""
        multiplier = 0x5DEECE66D
        increment = 11
        mask = (1 << 48) - 1
        rng_state = np.uint64(((seed + partition_id) ^ multiplier) & mask)
        powers = ()
        for _, block in items:
            if (n := 2 * n_topics * len(block["term_codes"])) > len(powers):
                powers = np.full(n, multiplier, np.uint64).cumprod()
                offsets = (powers.cumsum() - powers + 1) * increment
            states = (powers[:n] * rng_state + offsets[:n]) & mask
            rng_state = states[-1]
            draws = (states[::2] >> 22 << 27) + (states[1::2] >> 21)
            yield block, draws.reshape(-1, n_topics).T.astype(float, order="C")

    def e_step(
        partition_id: int, items: Iterable[tuple]
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Compute unnormalised topic probabilities. The last pass's term counts precede the blocks."""
        counts = np.zeros((n_features, n_topics))
        term_probs = None
        for _, item in items:
            if "shard" in item:
                counts[item["terms"]] = item["counts"]
                continue
            if term_probs is None:
                totals = counts.sum(axis=0) + n_features * term_prior
                term_probs = np.divide(
                    np.add(counts, term_prior, out=counts), totals, out=counts
                )
            probs = term_probs[item["terms"]].T.take(item["term_codes"], axis=1)
            probs *= np.repeat(item["topics"] + doc_prior, item["sizes"], axis=1)
            yield item, probs

    term_counts = None
    for iteration in range(n_passes + 1):
        previous_state, assign = state, e_step if iteration else random_init
        if iteration:
            replicated = term_counts.flatMap(
                lambda shard: [(i, shard) for i in range(n_partitions)]
            )
            # Both RDDs share a partitioner, so the union merges corresponding partitions.
            state = replicated.partitionBy(n_partitions).union(state)
        state = state.mapPartitionsWithIndex(
            lambda index, items, assign=assign: m_step(index, assign(index, items)),
            True,
        ).persist(StorageLevel.MEMORY_AND_DISK)
        if (
            iteration
            and iteration % _PASSES_PER_CHECKPOINT == 0
            and state.context.getCheckpointDir()
        ):
            state.checkpoint()
        term_counts = _sum_counts_by_shard(state, n_features, n_topics)
        term_counts.count()
        previous_state.unpersist()

    counts = np.zeros((n_topics, n_features))
    for shard in term_counts.collect():
        counts[:, shard["terms"]] = shard["counts"].T
    state.unpersist()
    return counts


def _blocks(vectors: DataFrame) -> RDD:
    """Pack non-zero entries into array blocks of whole documents, in order and keyed by partition."""

    def dictionary_encode(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
        uniques, codes = np.unique(values, return_inverse=True)
        return {
            f"{name}s": uniques,
            f"{name}_codes": codes.astype(np.min_scalar_type(len(uniques))),
        }

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            values = batch["values"].flatten().to_numpy()
            terms = batch["indices"].flatten().to_numpy()[values != 0]
            doc_indices = batch["values"].value_parent_indices().to_numpy()[values != 0]
            values = values[values != 0]
            block_starts = np.unique(
                doc_indices.searchsorted(doc_indices[::_ENTRIES_PER_BLOCK])
            )
            for start, end in pairwise([*block_starts, len(doc_indices)]):
                block = {
                    **dictionary_encode("term", terms[start:end]),
                    **dictionary_encode("weight", values[start:end]),
                    "sizes": np.unique(doc_indices[start:end], return_counts=True)[1],
                }
                yield pa.record_batch(
                    {"part": [partition_id], "block": [pickle.dumps(block)]}
                )

    entries = vectors.select(F.unwrap_udt("features").alias("v")).select(
        "v.indices", "v.values"
    )
    packed = entries.mapInArrow(pack_blocks, "part bigint, block binary").rdd
    return (
        packed.map(tuple).partitionBy(packed.getNumPartitions()).mapValues(pickle.loads)
    )


def _sum_counts_by_shard(state: RDD, n_features: int, n_topics: int) -> RDD:
    """Sum the term counts across partitions, with one task per vocabulary shard."""
    n_partitions = state.getNumPartitions()

    def sum_shard(shard: int, items: Iterable[tuple]) -> Iterator[dict]:
        terms = np.arange(shard, n_features, n_partitions)
        counts = np.zeros((len(terms), n_topics))
        for _, item in items:
            counts[item["terms"] // n_partitions] += item["counts"]
        is_active = counts.any(axis=1)
        yield {"shard": shard, "terms": terms[is_active], "counts": counts[is_active]}

    shards = (
        state.values()
        .filter(lambda item: "shard" in item)
        .keyBy(lambda item: item["shard"])
    )
    return shards.partitionBy(n_partitions).mapPartitionsWithIndex(sum_shard)


def to_mllib_model(
    spark: SparkSession,
    counts: np.ndarray,
    doc_concentration: float,
    topic_concentration: float,
) -> LocalLDAModel:
    """Build an MLlib model from topic-term counts, which it only accepts in its on-disk format."""
    n_topics, n_features = counts.shape
    matrix = {
        "type": 1,
        "numRows": n_features,
        "numCols": n_topics,
        "isTransposed": False,
    }
    fields = {
        "vocabSize": ("integer", n_features),
        "topicsMatrix": (MatrixUDT(), matrix | {"values": counts.ravel()}),
        "docConcentration": (
            VectorUDT(),
            {"type": 1, "values": [doc_concentration] * n_topics},
        ),
        "topicConcentration": ("double", topic_concentration),
        "gammaShape": ("double", GAMMA_SHAPE),
    }
    udt_schema = StructType()
    sql_schema = StructType()
    for name, (data_type, _) in fields.items():
        udt_schema.add(name, data_type)
        sql_schema.add(
            name, data_type if isinstance(data_type, str) else data_type.sqlType()
        )
    row = pa.table(
        {name: [value] for name, (_, value) in fields.items()},
        to_arrow_schema(sql_schema),
    )
    folder = create_scratch_folder(spark, "lda")
    # The JVM unpickles long lists in quadratic time, and Arrow supports plain structs but not UDTs.
    spark.createDataFrame(row, sql_schema).write.parquet((folder / "plain").uri)
    udt_df = spark.read.schema(udt_schema).parquet((folder / "plain").pattern)
    udt_df.write.parquet((folder / "data").uri)
    metadata = {
        "class": MODEL_CLASS,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": folder.name,
        "paramMap": {"k": n_topics},
        "defaultParamMap": {},
    }
    (folder / "metadata/part-00000").create(json.dumps(metadata))
    model = LocalLDAModel.load(folder.pattern)
    folder.remove()
    return model

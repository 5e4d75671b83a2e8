"""Vectorised inference of document topic weights from a fitted LDA model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chatterlake.learning.lda import GAMMA_SHAPE, MODEL_CLASS

_ENTRIES_AT_A_TIME = 65_536
_TOLERANCE = 1e-3


def infer_topic_weights(
    spark: SparkSession, features: Column, counts: np.ndarray, doc_concentration: float
) -> Column:
    """Infer topic weights for sparse ``features`` from topic-term ``counts``.

    This is the variational inference of ``LocalLDAModel.transform``, with the same initialisation
    and per-document convergence test. Documents of similar length are batched into arrays.
    An all-zero feature vector gets all-zero weights.
    """
    init_gamma = _draw_initial_weights(spark, len(counts))

    # Nested so that they are pickled by value and executors do not need this package installed.
    def digamma(x: np.ndarray) -> np.ndarray:
        """Approximate digamma with six recurrence steps, in pairs, then the asymptotic series."""
        product, shifted = x * (x + 5), x + 6
        recurrence = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
        inv_square = 1 / (shifted * shifted)
        series = np.zeros_like(x)
        for coefficient in (
            -1 / 12,
            691 / 32760,
            -1 / 132,
            1 / 240,
            -1 / 252,
            1 / 120,
            -1 / 12,
        ):
            series += coefficient
            series *= inv_square
        return (
            np.log(shifted)
            - 0.5 / shifted
            + series
            - recurrence
            + mllib_digamma_error(x)
        )

    def mllib_digamma_error(x: np.ndarray) -> np.ndarray:
        """Return the error of MLlib's digamma: up to 3e-9, enough to affect its weights.

        MLlib uses the Commons Math version, which recurses up to 49 and flips two series signs.
        """
        shifted = x + np.ceil(np.maximum(49 - x, 0))
        inv_square = 1 / (shifted * shifted)
        return inv_square * inv_square * (inv_square / 126 - 1 / 60)

    def exp_dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
        return np.exp(digamma(alpha) - digamma(alpha.sum(axis=1, keepdims=True)))

    with np.errstate(divide="ignore", over="ignore"):
        beta_broadcast = spark.sparkContext.broadcast(
            exp_dirichlet_expectation(counts).T.copy()
        )

    def infer_batch(beta: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
        """Run variational updates until every document has converged."""
        gamma = np.tile(init_gamma, (len(term_weights), 1))
        final_gamma, rows, is_active = (
            gamma.copy(),
            np.arange(len(gamma)),
            np.ones(len(gamma), bool),
        )
        while len(rows):
            theta = exp_dirichlet_expectation(gamma)
            previous_gamma = gamma
            scaled = term_weights / ((beta @ theta[:, :, None])[:, :, 0] + 1e-100)
            gamma = theta * (scaled[:, None] @ beta)[:, 0] + doc_concentration
            converged = is_active & ~(
                np.abs(gamma - previous_gamma).mean(axis=1) > _TOLERANCE
            )
            final_gamma[rows[converged]] = gamma[converged]
            is_active &= ~converged
            if is_active.mean() < 0.75:
                compacted = [
                    arr[is_active]
                    for arr in (rows, gamma, beta, term_weights, is_active)
                ]
                rows, gamma, beta, term_weights, is_active = compacted
        return final_gamma / final_gamma.sum(axis=1, keepdims=True)

    @F.arrow_udf("array<double>")
    def infer(vectors: pa.Array) -> pa.Array:
        terms, values = (
            vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
        )
        sizes = vectors.field("values").value_lengths().to_numpy()
        offsets = sizes.cumsum() - sizes
        weights = np.zeros((len(sizes), len(init_gamma)))
        nonzero_rows = np.unique(np.repeat(np.arange(len(sizes)), sizes)[values != 0])
        buckets = np.ceil(np.log2(sizes[nonzero_rows]))
        for bucket_rows in (
            nonzero_rows[buckets == bucket] for bucket in np.unique(buckets)
        ):
            positions = np.arange(sizes[bucket_rows].max())
            batch_size = max(_ENTRIES_AT_A_TIME // len(positions), 1)
            for rows in np.split(
                bucket_rows, range(batch_size, len(bucket_rows), batch_size)
            ):
                mask = positions < sizes[rows, None]
                entries = offsets[rows, None] + positions * mask
                weights[rows] = infer_batch(
                    beta_broadcast.value[terms[entries]], values[entries] * mask
                )
        return pa.ListArray.from_arrays(
            np.arange(0, weights.size + 1, len(init_gamma)), weights.ravel()
        )

    return infer(F.unwrap_udt(features))


def _draw_initial_weights(spark: SparkSession, n_topics: int) -> np.ndarray:
    """Draw the initial weights MLlib uses for every document, with the same random generator.

    MLlib draws them with the model's default seed, regardless of any seed set later.
    """
    jvm = spark._jvm
    seed = getattr(jvm, "java.util.Objects").hashCode(MODEL_CLASS)
    seed_array = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_array[0], seed_array[1] = np.array([seed], ">i8").view(">i4").tolist()
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_array)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(
        GAMMA_SHAPE, 1 / GAMMA_SHAPE, basis
    )
    return np.array([gamma.draw() for _ in range(n_topics)])

"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors
modulo 2**32 (the lattice hash of Bellare and Micciancio, 1997). Fingerprints are therefore
independent of paragraph order and can be updated incrementally without rereading the full text.

Vector components are small relative to the modulus, so the sums rarely wrap around. They also act
as random projections of the paragraph counts, which can be used to estimate text similarity.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128

_MODULUS = 2**32
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as an array of 32-bit lanes.

    Paragraphs are the non-empty segments between line feeds. They are not normalized, and every
    occurrence counts. A null or empty text has an all-zero fingerprint.
    """
    return F.arrow_udf(_sum_paragraph_hashes, "array<int>")(text.cast("binary"))


def insert(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after adding the paragraphs of a text."""
    return F.zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: _signed_mod(a.cast("bigint") + b)
    )


def delete(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of a text."""
    return F.zip_with(
        lanes, fingerprint(paragraphs), lambda a, b: _signed_mod(a.cast("bigint") - b)
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts have in common, from 0 to 1.

    This is the Tanimoto coefficient of the fingerprints. It is exactly 1 for equal fingerprints,
    including those of two empty texts, and otherwise has a standard error of about 0.05.
    """
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    sq_diffs = F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    dot_product, sq_distance = (
        F.reduce(terms, F.lit(0.0), lambda acc, x: acc + x)
        for terms in (products, sq_diffs)
    )
    estimate = 1 / (1 + F.try_divide(sq_distance, F.greatest(dot_product, F.lit(0.0))))
    return F.when(left == right, 1.0).otherwise(F.coalesce(estimate, F.lit(0.0)))


def as_hex(lanes: Column) -> Column:
    """Format a fingerprint as a string with eight hex digits per lane."""
    digits = F.transform(lanes, lambda lane: F.hex(F.pmod(lane, F.lit(_MODULUS))))
    return F.lower(
        F.array_join(F.transform(digits, lambda lane: F.lpad(lane, 8, "0")), "")
    )


def fingerprint_documents(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or overwrite the ``fingerprint`` column, computed from each row's full text."""
    return documents.withColumn("fingerprint", fingerprint(F.col(text)))


def aggregate_fingerprints(
    fingerprinted: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the combined ``fingerprint`` of each group, such as a source or a whole corpus.

    The result is independent of row order and partitioning. Lanes are partially aggregated before
    the shuffle, so each task shuffles one row per group regardless of group size. Duplicate rows
    all count, null keys form their own group, and an empty corpus has an all-zero fingerprint.
    """
    lanes = F.col("fingerprint")
    sums = [F.sum(lanes[lane].cast("decimal(10, 0)")) for lane in range(LANES)]
    total = F.transform(
        F.array(*sums), lambda lane: _signed_mod(F.coalesce(lane, F.lit(0)))
    )
    return fingerprinted.groupBy(*by).agg(total.alias("fingerprint"))


def _signed_mod(value: Column) -> Column:
    """Reduce a value modulo 2**32 into the signed 32-bit range."""
    half = _MODULUS // 2
    return (F.pmod(value + half, F.lit(_MODULUS)) - half).cast("int")


def _sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), np.int64)
    for total, text in zip(sums, texts):
        counts = Counter(filter(None, (text.as_py() or b"").split(b"\n")))
        for batch in batched(counts, _PARAGRAPHS_PER_BATCH):
            digests = b"".join(
                [hashlib.shake_128(paragraph).digest(2 * LANES) for paragraph in batch]
            )
            vectors = np.frombuffer(digests, "<i2").reshape(-1, LANES)
            total += np.array([counts[paragraph] for paragraph in batch]) @ vectors
    offsets = np.arange(len(texts) + 1) * LANES
    return pa.ListArray.from_arrays(offsets, sums.astype(np.int32).ravel())

"""Test token IDs against the reference tokenizer and packing against best-fit decreasing."""

import os
import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlake.llm import packing, tokens
from chatterlake.llm.queries import TOKENIZER_NAME, packed_pieces
from chatterlake.session import settings
from tests.llm.corpus import documents, prose
from tests.support import to_multiset, make_df, read_snapshot_records

FRAGMENTS = [*"ab.,'s ÉİßǅZ1\n\t\r\x0b\x1c\x00\xa0́ 中😀Σ!", "<|endoftext|>", "the"]


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, max_length, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def sequential_gaps(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return free_capacities


def sequential_best_fit(lengths, capacity):
    return len(sequential_gaps(lengths, capacity))


def count_sequences(rows, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return tokenizer, tokens.Encoder(tokenizer.to_str())


@hypothesis_settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            token_ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_tokenizes_edge_case_and_long_texts(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 50)
    long_text = prose(random.Random(1), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "a  b\n"),
        *[(4, "a " * 63)] * 2,
        (5, "a " * 64),
        (6, long_text),
    ]
    conflicting_df = documents(spark, rows).withColumn("ids", F.lit(1))
    pieces_df = tokens.tokenize_into_pieces(
        conflicting_df, tokenizer_file(name), max_length=64
    )
    assert to_multiset(pieces_df) == to_multiset(expected_pieces(rows, 64, name))


def test_query_packs_all_pieces_with_best_fit_efficiency(spark, typical):
    rows = packed_pieces(spark, typical).collect()
    texts = [
        (row["doc_id"], row["text"])
        for row in read_snapshot_records(typical, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(texts, 2048)
    ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert count_sequences(rows, 2048) == sequential_best_fit(
        [row.length for row in rows], 2048
    )


@pytest.mark.parametrize(
    "choices", [range(1, 101), [1, 2, 3], [30], [51, 49, 26, 100, 7, 7, 7]]
)
def test_distributed_packing_matches_sequential_best_fit(spark, choices):
    lengths = random.Random(2).choices(choices, k=6000)
    pieces_df = make_df(spark, enumerate(lengths), id="bigint", length="int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = packing.pack_best_fit(pieces_df, 100).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(enumerate(lengths))
    assert count_sequences(rows, 100) == sequential_best_fit(lengths, 100)
    sequence_lengths = Counter()
    for row in rows:
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(
        100 - length for length in sequence_lengths.values()
    ) == sequential_gaps(lengths, 100)


def test_packing_is_deterministic_regardless_of_partitioning(spark):
    pieces_df = spark.range(600).selectExpr("id", "30 + id % 40 AS length")
    first_df, second_df = (
        packing.pack_best_fit(pieces_df.repartition(n), 100, ties=["id"])
        for n in (1, 5)
    )
    assert to_multiset(first_df) == to_multiset(second_df)


def test_handles_invalid_lengths_duplicates_and_conflicting_columns(spark):
    rows = [(length, "mine", "old") for length in (None, 0, 11, 5, 5)]
    pieces_df = make_df(spark, rows, length="int", rank="string", offset="string")
    expected = [(length, "mine", None, None) for length in (None, 0, 11)]
    expected += [(5, "mine", 0, 0), (5, "mine", 5, 0)]
    assert to_multiset(packing.pack_best_fit(pieces_df, 10)) == to_multiset(expected)


def test_sequences_are_assembled_in_order(spark):
    pieces_df = make_df(
        spark, [(1, b"c"), (2, b"ab"), (3, b"xyz")], length="int", ids="binary"
    )
    sequences = packing.assemble_sequences(
        packing.pack_best_fit(pieces_df, 3)
    ).collect()
    assert sorted((row.ids, row.offsets) for row in sequences) == [
        (b"abc", [0, 2]),
        (b"xyz", [0]),
    ]


def test_empty_table(spark):
    pieces_df = tokens.tokenize_into_pieces(documents(spark, []), tokenizer_file())
    assert packing.pack_best_fit(pieces_df, 2048).count() == 0

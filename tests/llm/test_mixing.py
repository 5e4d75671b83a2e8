"""Test that source mixing reaches each source's target by resampling whole documents."""

import math
import struct
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatterlake.llm import mixing
from chatterlake.llm.queries import source_mix, with_copies
from tests.llm.corpus import get_query_plan, make_sourced_df
from tests.support import to_multiset, read_snapshot_records


def collect_targets(plan_df):
    return {row.source: row.target for row in plan_df.collect()}


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # In code point order the weights are B 3, a 1, é 2 and null 3, and the budget is 600. First B
    # is capped at 20, then null at 180, then é at 200, which leaves 200 for a.
    sizes = {"a": 200, "B": 10, "é": 100, None: 90}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    expected = {"B": 20, "a": 200, "é": 200, None: 180}
    assert collect_targets(with_copies(make_sourced_df(spark, rows))) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_copies_match_sampling_rate_regardless_of_partitioning(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("chatterlake.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("chatterlake.operators.lookup.ROWS_PER_SALT", 500)
    docs = make_sourced_df(
        spark, [(n, "two words", "abc"[n % 3]) for n in range(12_000)]
    )
    weight_fn = mixing.named_weights({"a": 9, "b": 1})
    mixed_rows = mixing.emit_copies(mixing.plan_mix(docs, weight_fn)).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx({"a": 10_800, "b": 1200}, abs=120)
    assert {(row.source, row.copies) for row in mixed_rows} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)
    assert to_multiset(
        mixing.emit_copies(mixing.plan_mix(docs.repartition(7), weight_fn))
    ) == to_multiset(mixed_rows)


def test_seed_changes_sampled_documents(spark):
    docs = make_sourced_df(spark, [(n, "w", "a") for n in range(100)])
    weight_fn = mixing.named_weights({}, default=1)
    first_df, second_df = (
        mixing.plan_mix(docs, weight_fn, total_ratio=0.5, seed=seed) for seed in (1, 2)
    )
    assert to_multiset(first_df) != to_multiset(second_df)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [(1, None, "void"), (2, " \t\x0b", "void"), (None, "a\xa0b\x0cc", "x")]
    rows += [(4, "d", "x"), (4, "d", "x"), (5, "w " * 10**6, "x")]
    conflicting_df = make_sourced_df(spark, rows).withColumns(
        dict.fromkeys(["size", "key", "draw"], F.lit("mine"))
    )
    plan_df = mixing.plan_mix(conflicting_df, mixing.cyclic_weights([1]), total_ratio=2)
    expected = [(1, 0, 0), (2, 0, 0), (None, 2, 2), (4, 1, 2), (4, 1, 2), (5, 10**6, 2)]
    assert to_multiset(plan_df.select("doc_id", "size", "copies")) == to_multiset(
        expected
    )
    assert to_multiset(plan_df.select("key", "draw").distinct()) == to_multiset(
        [("mine", "mine")]
    )


def test_empty_table(spark):
    assert mixing.emit_copies(with_copies(make_sourced_df(spark, []))).count() == 0


def test_query_meets_budget_without_python_udfs(spark, typical, capsys):
    mix_df = source_mix(spark, typical)
    query_plan = get_query_plan(mix_df, capsys)
    assert not any(
        keyword in query_plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    rows = mix_df.collect()
    assert sum(collect_targets(mix_df).values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in collect_targets(mix_df).items():
        source_rows = [row for row in rows if row.source == source]
        max_stddev = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= 4 * max_stddev


def exact_targets(sizes):
    weights, capped = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[source] for source in weights.keys() - capped)
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in weights.keys() - capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, n in allocations.items()
            if n > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def draw(doc_id, text):
    """Reproduce Spark's xxhash64 of (seed, ID, text), scaled to [0, 1); its initial seed is 42."""
    state = 42
    for field_bytes in (struct.pack("<i", 0), struct.pack("<q", doc_id), text.encode()):
        state = xxh64_intdigest(field_bytes, state)
    return Fraction(state >> 11, 2**53)


def test_query_copy_counts_match_reference(spark, typical):
    rows = read_snapshot_records(typical, "documents")
    sizes = Counter()
    for row in rows:
        row["size"] = len(row["text"].encode().split())
        sizes[row["source"]] += row["size"]
    targets, expected = exact_targets(sizes), []
    for row in rows:
        source_size = sizes[row["source"]]
        target = targets[row["source"]]
        base_copies, fraction = divmod(Fraction(target, source_size), 1)
        copies = base_copies + (draw(row["doc_id"], row["text"]) < fraction)
        expected.append(
            (
                row["doc_id"],
                row["size"],
                source_size,
                float(target),
                row["size"] * copies,
            )
        )
    assert to_multiset(
        source_mix(spark, typical).drop("source", "copies")
    ) == to_multiset(expected)

"""Test that substring deduplication removes the same bytes as a brute-force window scan."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chatterlake.llm import repeats, suffix_index
from chatterlake.llm.queries import documents_without_repeats
from chatterlake.llm.suffix_index import SuffixIndex
from chatterlake.operators.keyed import union_all
from chatterlake.session import settings
from tests.llm.corpus import documents, get_query_plan, prose, replace_words
from tests.support import to_multiset, read_snapshot_records

SMALL_TASK_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force_remove_repeats(rows, min_length):
    """Return the retained bytes and removed ranges for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results[doc_id] = (
            kept_bytes,
            [match.span() for match in re.finditer(b"x+", mask)],
        )
    return results


def removed(df, **options):
    result = repeats.remove_repeats(df, **options).collect()
    return {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed))) for row in result
    }


def make_index_input(spark, rows):
    return documents(spark, rows).selectExpr("doc_id AS doc", "0 AS variant", "text")


def overlapping_corpus():
    rng = random.Random(9)
    passage, base = prose(rng, 60), prose(rng, 300)
    texts = [
        base,
        base,
        "a" * 700,
        "ab " * 300,
        "b" + "a" * 100,
        passage[:60],
        passage[60:],
        "",
    ]
    texts += [replace_words(rng, base, 8) for _ in range(10)]
    for _ in range(120):
        start = rng.randrange(40)
        texts.append(
            prose(rng, 9)
            + passage[start : start + rng.randint(80, 100)]
            + prose(rng, 9)
        )
    texts += ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(5)]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


def test_query_matches_brute_force(spark, small):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_snapshot_records(small, "documents")
    ]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, (kept_bytes, spans) in brute_force_remove_repeats(rows, 100).items()
    ]
    assert to_multiset(documents_without_repeats(spark, small)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("min_length", "spans_per_head"), [(100, 50_000), (100, 5), (7, 40)]
)
def test_finds_all_repeats_with_small_tasks_and_skewed_keys(
    spark, monkeypatch, min_length, spans_per_head
):
    monkeypatch.setattr(repeats, "SPANS_PER_HEAD", spans_per_head)
    monkeypatch.setattr(suffix_index, "WINDOWS_PER_STEP", 333)
    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_BLOCK", 9)
    monkeypatch.setattr(suffix_index, "SHARD_BYTES", 500)
    rows = overlapping_corpus()
    with settings(spark, SMALL_TASK_SETTINGS):
        actual = removed(documents(spark, rows), min_length=min_length, n_batches=3)
    assert actual == brute_force_remove_repeats(rows, min_length)


def test_levels_compact_geometrically_across_save_and_load(spark, tmp_path):
    rows = overlapping_corpus()
    texts_df = make_index_input(spark, rows)
    index, matches, level_sizes = SuffixIndex(spark, 20), [], []
    for batch in range(5):
        matches.append(index.add(texts_df.filter(F.pmod("doc", F.lit(5)) == batch)))
        if batch == 2:
            index.save(str(tmp_path / "index"))
            index = SuffixIndex.load(spark, str(tmp_path / "index"))
        index.compact()
        level_sizes.append([level.n_batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex.load(spark, str(tmp_path / "index"), 50)

    actual = repeats.find_repeated_spans(texts_df, union_all(matches)).collect()
    covered = {
        (row.doc, start + offset)
        for row in actual
        for start, n in row.spans
        for offset in range(n)
    }
    expected = [
        (n, span)
        for n, (_, spans) in brute_force_remove_repeats(rows, 100).items()
        for span in spans
    ]
    assert covered == {(n, offset) for n, span in expected for offset in range(*span)}


def test_only_the_new_batch_is_shuffled(spark, monkeypatch, capsys, tmp_path):
    texts_df = make_index_input(spark, overlapping_corpus())
    index_dir = str(tmp_path / "it's [saved]")
    index = SuffixIndex(spark, 20)
    index.add(texts_df.filter("doc < 0"))
    index.save(index_dir)
    index = SuffixIndex.load(spark, index_dir)
    plans = []
    assert index.levels[0].blocks.count() > 0

    def capture_plan(write_fn):
        def wrapper(df, *args, **kwargs):
            plans.append(get_query_plan(df, capsys))
            return write_fn(df, *args, **kwargs)

        return wrapper

    for name in ("store", "write_bucketed"):
        monkeypatch.setattr(
            suffix_index, name, capture_plan(getattr(suffix_index, name))
        )
    index.add(texts_df.filter("doc >= 0"))
    index.compact()
    assert [plan.count("Exchange") for plan in plans] == [0, 1, 0, 0]
    assert SuffixIndex.load(spark, index_dir).levels[0].blocks.count() > 0
    assert not spark.catalog.listTables(pattern="bucketed*")


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    rng = random.Random(11)
    passage = prose(rng, 60)[:99]
    rows = [(n, f"{n % 1000:03}{passage}") for n in range(3000)]
    index = SuffixIndex(spark, 20)
    index.add(make_index_input(spark, rows).coalesce(1))
    assert index.levels[0].blocks.agg(F.max(F.length("suffixes"))).first()[0] < 3000
    assert removed(documents(spark, rows), n_batches=2) == brute_force_remove_repeats(
        rows, 100
    )


def test_empty_index_round_trips_and_save_rejects_existing_directory(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    SuffixIndex(spark, 20, 50).save(index_dir)
    index = SuffixIndex.load(spark, index_dir, 50)
    assert (index.n_shards, index.levels) == (20, [])
    with pytest.raises(FileExistsError):
        index.save(index_dir)


def test_handles_edge_case_rows_split_characters_and_column_conflicts(spark):
    rows = [(1, "abcé"), (2, "xabcèy"), (3, None), (None, "abcé!")]
    rows += [(5, "twin"), (5, "twin"), (5, "else")]
    conflicting_df = documents(spark, rows).withColumns(
        {"spans": F.lit(7), "removed": F.lit(8)}
    )
    result_df = repeats.remove_repeats(conflicting_df, min_length=4, n_batches=1)
    assert result_df.columns == ["doc_id", "text", "spans", "removed", "kept_bytes"]
    expected = [
        (n, text, 7, text.encode()) for n, text in [rows[0], (None, "!"), *rows[4:]]
    ]
    expected += [(2, "xy", 7, b"x\xa8y"), (3, None, 7, b"")]
    assert to_multiset(result_df.drop("removed")) == to_multiset(expected)


def test_very_long_texts(spark):
    long_bytes = prose(random.Random(10), 300_000).encode()
    rows = [
        (1, long_bytes.decode()),
        (2, "#" + long_bytes.decode()),
        (3, "z" * 2_000_000),
    ]
    expected = {
        1: (long_bytes, []),
        2: (b"#", [(1, len(long_bytes) + 1)]),
        3: (b"z", [(1, 2_000_000)]),
    }
    assert removed(documents(spark, rows), n_batches=1) == expected


def test_empty_table(spark):
    assert removed(documents(spark, [])) == {}

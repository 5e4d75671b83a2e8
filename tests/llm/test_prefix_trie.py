"""Test the prefix trie against a tuple-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatterlake.llm import radix_tree
from chatterlake.llm.prefix_trie import (
    number_turns,
    build_prefix_trie,
    with_end_digests,
)
from chatterlake.llm.radix_tree import RadixTree
from tests.support import to_multiset, make_df


def make_conversations_df(spark, rows):
    return make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def brute_force(rows, empty_conv_ids=()):
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    normalized = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalized):
        paths[conv_id] += ((role, text),)
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
        )
        yield (
            conv_ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            parents.count(node),
            sum(other not in parents for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def branching_rows():
    rng = random.Random(3)
    texts = ["hi", "hi", "hi", "é🙂", "", None]
    rows = [
        (conv_id, turn, rng.choice(["user"] * 9 + [None]), rng.choice(texts))
        for conv_id in range(-5, 90)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [
        (200 + n, turn, "user", "again")
        for n in range(30)
        for turn in range(6 + n % 3 * 3)
    ]
    tied_rows = [
        (300, 1, "b", "x"),
        (300, 1, "a", "z"),
        (300, 1, "a", "y"),
        (300, None, "c", "first"),
    ]
    long_rows = [(conv_id, 0, "user", "long " * 100_000) for conv_id in (301, 302)]
    concat_collisions = [(303, 0, "ab", "c"), (304, 0, "a", "bc")]
    return [
        *rows,
        *tied_rows,
        tied_rows[0],
        *long_rows,
        *concat_collisions,
        (None, 0, "", ""),
    ]


@given(st.lists(st.binary(max_size=5) | st.text("ab", max_size=9).map(str.encode)))
def test_radix_tree_is_sorted_and_path_compressed(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    traversal = tree.walk()
    assert [node.value for node, _ in traversal if node.value is not None] == sorted(
        set(keys)
    )
    for node, parent_index in traversal[1:]:
        assert node.depth > traversal[parent_index][0].depth
        assert node.value is not None or len(list(node.layout.branches())) > 1


def test_node_grows_through_all_four_layouts():
    tree, first_used_at = RadixTree(), {}
    for count, byte in enumerate(random.Random(1).sample(range(256), 256), 1):
        tree.insert(bytes([byte, 7]), byte)
        first_used_at.setdefault(type(tree.root.layout), count)
        assert tree.root.layout.find(byte).value == byte
    layouts = [
        radix_tree.Layout4,
        radix_tree.Layout16,
        radix_tree.Layout48,
        radix_tree.Layout256,
    ]
    assert first_used_at == dict(zip(layouts, [1, 5, 17, 49]))
    assert [node.value for node, _ in tree.walk()[1:]] == list(range(256))


@pytest.mark.parametrize("sizes", [{}, {"segment_turns": 3, "block_turns": 7}])
def test_trie_matches_brute_force_across_segment_and_block_sizes(spark, sizes):
    rows = branching_rows()
    conflicting_df = make_conversations_df(spark, rows).withColumns(
        {"position": F.lit(9), "size": F.lit("s")}
    )
    placeholders_df = make_df(
        spark, [(400, 0), (-9, 0), (3, 0)], conv_id="bigint", position="bigint"
    )
    turns_df = number_turns(conflicting_df).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    assert to_multiset(
        with_end_digests(build_prefix_trie(turns_df, **sizes))
    ) == to_multiset(brute_force(rows, [400, -9]))


def test_empty_input_returns_only_root_node(spark):
    nodes_df = with_end_digests(
        build_prefix_trie(number_turns(make_conversations_df(spark, [])))
    )
    assert to_multiset(nodes_df) == to_multiset(
        [(None, 0, None, 0, 0, 1, 0, hashlib.sha256().hexdigest())]
    )

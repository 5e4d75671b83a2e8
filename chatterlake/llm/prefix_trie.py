"""Build a trie of conversations to find shared prefixes and the tokens saved by sharing them.

Each turn has a 128-bit big-endian id, and a conversation's key is the concatenation of its turn
ids. The distinct keys are range-sorted and split into blocks of bounded size, so neither a common
prefix nor a heavily duplicated conversation causes task skew. Each block builds an adaptive radix
tree and emits the nodes at turn boundaries. Only nodes on the path to a block's last key can
continue into the next block; their partial aggregates are merged afterwards.

Very long conversations are split into segments. A segment's key starts with a *stem*, a hash of all
preceding turns, so the segments form a forest in which each deeper tree is attached to a node of
another tree.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatterlake.llm.frames import null_safe_key, store
from chatterlake.llm.radix_tree import Node, RadixTree
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import rank_all, running_total

ID_BYTES = 16
SEGMENT_TURNS = 1024
BLOCK_TURNS = 16_384

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS)
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NODE_COLUMNS, pa.int64()),
        "is_stem": pa.bool_(),
        "is_partial": pa.bool_(),
        "name": pa.binary(),
        "parent_name": pa.binary(),
    }
)


class PrefixTrie(NamedTuple):
    """The result of :func:`build_prefix_trie`.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix. A node's members
    are the conversations that start with its prefix. The columns are ``conv_id`` (the smallest
    member id), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and
    the subtree totals ``n_leaves`` and ``saved_tokens`` (the total size of the turns that prefix
    sharing deduplicates).

    ``ends`` has one row per conversation, identified by ``member``, with the ``conv_id`` and
    ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``position``, ``turn_id`` and ``size``.

    Turns are ordered by ``turn`` (nulls first), then by ``role`` and ``text`` (nulls treated as
    empty strings). Duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored. Texts of any length are hashed map-side, and only those
    needed to break a tie are sorted. ``size`` defaults to the text length in code points.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    turns = conversations.dropna(subset="conv_id").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        null_safe_key(F.col("turn")).alias("turn"),
        F.unhex(digest.substr(1, 2 * ID_BYTES)).alias("turn_id"),
        (F.length(text) if size is None else size).cast("bigint").alias("size"),
        F.struct(role.alias("role"), text.alias("text")).alias("content"),
    )
    turn_keys = ["conv_id", "turn"]
    ties, stats = store(
        turns.groupBy(*turn_keys).count().where("count > 1"), "tied-turns"
    )
    order_by = [F.desc("turn.is_null"), F.col("turn.value")]
    if stats.rows:
        size_bound = 64 * stats.rows
        turns = lookup(
            turns,
            ties,
            turn_keys,
            "left",
            spread_by="turn_id",
            dimension_bytes=size_bound,
        )
        turns = turns.withColumn(
            "tie_break", F.when(F.isnotnull("count"), F.col("content"))
        )
        order_by.append(F.col("tie_break"))
    ranked = rank_all(turns.drop("content"), ["conv_id"], order_by)
    return ranked.selectExpr("conv_id", "rank_position AS position", "turn_id", "size")


def build_prefix_trie(
    turns: DataFrame,
    *,
    segment_turns: int = SEGMENT_TURNS,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, the output of :func:`number_turns`.

    A row with position 0 is a placeholder for a conversation with no turns. Empty input yields
    only a root with no members and a null ``conv_id``. ``segment_turns`` bounds the size of a row
    and ``block_turns`` the size of a task; neither affects the result.
    """
    if block_turns <= segment_turns:
        raise ValueError("a block must hold more turns than a segment")
    segments, stats = store(
        _split_into_segments(turns, segment_turns), "segments", deepest=F.max("start")
    )
    with_totals = segments.withColumns(dict.fromkeys(_TOTAL_COLUMNS[1:], F.lit(0)))
    if stats.deepest:
        descendant_forest = _build_forest(with_totals.where("start > 0"), block_turns)
        with_totals = _with_descendant_totals(
            segments, descendant_forest.where("is_stem")
        )
    forest = _build_forest(with_totals, block_turns)
    nodes = forest.where("depth = 0 OR NOT is_stem").select(*_NODE_COLUMNS)
    if not stats.rows:
        empty_root = [
            F.lit(value).cast("bigint") for value in (None, 0, None, 0, 0, 1, 0)
        ]
        nodes = turns.sparkSession.range(1).select(*empty_root).toDF(*_NODE_COLUMNS)

    last_segments = segments.where("NOT goes_on").selectExpr(
        "conv_id AS member", "unhex(md5(key)) AS name"
    )
    nodes_by_hash = forest.select("name", "conv_id", "depth").dropna()
    ends = lookup(
        last_segments,
        nodes_by_hash,
        ["name"],
        spread_by="member",
        max_per_key=stats.rows,
    )
    return PrefixTrie(nodes, ends.select("member", "conv_id", "depth"))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversation ids that end at each.

    The ids are sorted ascending and joined with commas. SHA-256 does not support partial
    aggregation, so each node's ids are hashed as a single sorted stream.
    """
    node_keys = ["conv_id", "depth"]
    sorted_ends = trie.ends.repartition(*node_keys).sortWithinPartitions(
        *node_keys, "member"
    )
    digests = sorted_ends.mapInArrow(
        _compute_end_digests, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, node_keys, "left").fillna(
        {"ends_sha256": empty_digest}
    )


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    )
    current_node = digest = None
    for batch in batches:
        completed_rows = []
        for member, *node in zip(*batch.to_pydict().values()):
            if node == current_node:
                digest.update(b",%d" % member)
                continue
            if current_node:
                completed_rows.append((*current_node, digest.hexdigest()))
            current_node, digest = node, hashlib.sha256(b"%d" % member)
        if completed_rows:
            yield pa.record_batch(list(zip(*completed_rows)), schema=schema)
    if current_node:
        yield pa.record_batch(
            [[value] for value in (*current_node, digest.hexdigest())], schema=schema
        )


def _split_into_segments(turns: DataFrame, width: int) -> DataFrame:
    """Split conversations into segments of ``width`` turns. The last is shorter and may be empty."""
    position = F.col("position")
    segment_start = position - 1 - F.pmod(position - 1, width)
    next_turn_segment_start = position - position % width
    turn = F.when(position > F.col("start"), F.struct("position", "turn_id", "size"))
    segments = (
        turns.select("conv_id", "position", F.hex("turn_id").alias("turn_id"), "size")
        .withColumn(
            "start",
            F.explode(
                F.array_distinct(F.array(segment_start, next_turn_segment_start))
            ),
        )
        .where("start >= 0")
        .groupBy("conv_id", "start")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("path", F.array_join("turns.turn_id", ""))
        .withColumn("digest", F.sha2(F.concat_ws(":", "start", "path"), 256))
    )
    stems = _compute_stems(segments.where(F.size("turns") == width), width)
    stem = F.coalesce("stem", F.lit("00" * ID_BYTES))
    return segments.join(stems, ["conv_id", "start"], "left").select(
        "conv_id",
        "start",
        F.unhex(F.concat(stem, "path")).alias("key"),
        F.array_prepend("turns.size", F.lit(0).cast("bigint")).alias("sizes"),
        (F.size("turns") == width).alias("goes_on"),
    )


def _compute_stems(full_segments: DataFrame, width: int) -> DataFrame:
    """Compute the stem of each full segment's successor as the running XOR of segment digests."""
    running_window = Window.partitionBy("conv_id").orderBy("start")
    digest_words = (
        F.conv(F.substring("digest", pos, 8), 16, 10)
        for pos in range(1, 2 * ID_BYTES, 8)
    )
    xor_words = (
        F.lpad(F.hex(F.bit_xor(word.cast("bigint")).over(running_window)), 8, "0")
        for word in digest_words
    )
    next_start = (F.col("start") + width).alias("start")
    return full_segments.withColumn("stem", F.concat(*xor_words)).select(
        "conv_id", next_start, "stem"
    )


def _with_descendant_totals(segments: DataFrame, stems: DataFrame) -> DataFrame:
    """Add partial descendant totals to each segment, such that summing by key gives the full totals.

    Each descendant tree is attributed to its smallest member, whose path includes all of the
    tree's ancestors.
    """
    stem_totals = stems.select(
        "conv_id", F.col("depth").alias("start"), *_TOTAL_COLUMNS[1:]
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    descendant_window = bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    join_keys = ["conv_id", "start"]
    descendant_totals = (
        segments.select(*join_keys)
        .join(stem_totals, join_keys, "left")
        .withColumn("n_children", F.lag("n_children").over(bottom_up_window))
        .withColumns(
            {
                name: F.sum(name).over(descendant_window)
                for name in ("n_leaves", "saved_tokens")
            }
        )
    )
    return segments.join(descendant_totals.fillna(0), join_keys)


def _build_forest(segments: DataFrame, block_turns: int) -> DataFrame:
    """Build the segments' trees and return all their nodes, including stems."""
    blocks = _blocks(segments, block_turns).groupBy("block")
    block_nodes, _ = store(
        blocks.applyInArrow(
            _build_block_nodes, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
        ),
        "trie-parts",
    )
    merge_aggs = [
        (F.sum if name in _TOTAL_COLUMNS else F.min)(name).alias(name)
        for name in _PARTIAL_NODE_SCHEMA.names
        if name != "name"
    ]
    merged_nodes, stats = store(
        block_nodes.where("is_partial").groupBy("name").agg(*merge_aggs), "shared-nodes"
    )
    nodes = block_nodes.where("NOT is_partial").unionByName(merged_nodes)
    with_resolved_parents = lookup(
        nodes.where(F.isnotnull("parent_name")).drop("parent_conv_id"),
        merged_nodes.selectExpr("name AS parent_name", "conv_id AS parent_conv_id"),
        ["parent_name"],
        spread_by="conv_id",
        dimension_bytes=64 * stats.rows,
    )
    return nodes.where(F.isnull("parent_name")).unionByName(with_resolved_parents)


def _blocks(segments: DataFrame, block_turns: int) -> DataFrame:
    """Split the distinct keys into sorted blocks, each with the preceding key as its fence key."""
    distinct_keys = segments.groupBy("key", "start", "goes_on").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("sizes").alias("sizes"),
        F.count("*").alias("n_convs"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS[1:]],
    )
    sorted_keys = distinct_keys.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id()
    )
    keys, _ = store(sorted_keys.withColumn("forest", F.lit(0)), "sorted-keys")
    end_offset = F.col("running_total")
    key_block, next_key_block = (
        F.floor(offset / block_turns)
        for offset in (end_offset - F.size("sizes"), end_offset)
    )
    return (
        running_total(keys, ["forest"], "place", F.size("sizes"))
        .withColumn(
            "block", F.explode(F.array_distinct(F.array(key_block, next_key_block)))
        )
        .withColumn("is_fence", F.col("block") != key_block)
        .select("block", *_SegmentKey._fields)
    )


class _SegmentKey(NamedTuple):
    """A distinct segment with its smallest member id, member count and descendant totals."""

    key: bytes
    start: int
    sizes: list[int]
    goes_on: bool
    is_fence: bool
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int


@dataclass(slots=True)
class _Subtree:
    """Totals at and below the end of a node's path. ``first`` is the key with the lowest conv_id."""

    first: _SegmentKey | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    has_fence: bool = False
    is_partial: bool = False

    def add(self, child: "_Subtree", sizes: list[int]) -> None:
        """Merge a child subtree, given the ``sizes`` of the turns that end on its compressed path."""
        if self.first is None or child.first.conv_id < self.first.conv_id:
            self.first = child.first
        self.n_convs += child.n_convs
        self.n_children += 1 if sizes else child.n_children
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens + (child.n_convs - 1) * sum(sizes)
        self.has_fence |= child.has_fence
        self.is_partial |= child.is_partial


def _build_block_nodes(block: pa.Table) -> pa.Table:
    """Compute one block's contribution to the trie nodes.

    The fence key is inserted as a single member, and its path is then subtracted from the counts.
    This leaves exactly what the block adds to the totals of all preceding keys.
    """
    keys = sorted(
        map(
            _SegmentKey._make,
            zip(*block.select(_SegmentKey._fields).to_pydict().values()),
        )
    )
    if keys[0].is_fence:
        keys[0] = keys[0]._replace(n_convs=1, n_children=0, n_leaves=0, saved_tokens=0)
    tree = RadixTree()
    for key in keys:
        tree.insert(key.key, key)
    traversal = tree.walk()
    rows = _iter_turn_nodes(traversal, _build_subtrees(traversal, keys[-1]), keys[0])
    return pa.table(list(zip(*rows)), schema=_PARTIAL_NODE_SCHEMA)


def _build_subtrees(
    traversal: list[tuple[Node, int]], last_key: _SegmentKey
) -> list[_Subtree]:
    subtrees = [_Subtree() for _ in traversal]
    for i in range(len(traversal) - 1, 0, -1):
        (node, parent), subtree = traversal[i], subtrees[i]
        if key := node.value:
            n_leaves = key.n_leaves + (node.layout is None and not key.goes_on)
            totals = (key.n_convs, key.n_children, n_leaves, key.saved_tokens)
            subtree.add(
                _Subtree(key, *totals, key.is_fence, key.is_fence or key is last_key),
                [],
            )
        edge_turns = slice(
            traversal[parent][0].depth // ID_BYTES, node.depth // ID_BYTES
        )
        subtrees[parent].add(subtree, subtree.first.sizes[edge_turns])
    return subtrees


def _iter_turn_nodes(
    traversal: list[tuple[Node, int]], subtrees: list[_Subtree], fence: _SegmentKey
) -> Iterator[tuple]:
    """Yield a :data:`_PARTIAL_NODE_SCHEMA` row for each point in the tree where an id ends."""
    nearest_turn_nodes = {0: (None, None)}
    for i, (node, parent) in enumerate(traversal[1:], 1):
        subtree, (parent_conv_id, parent_hash) = subtrees[i], nearest_turn_nodes[parent]
        first = subtree.first
        start_turn = traversal[parent][0].depth // ID_BYTES
        end_turn = node.depth // ID_BYTES
        saved_tokens = subtree.saved_tokens + (subtree.n_convs - 1) * sum(
            first.sizes[start_turn:end_turn]
        )
        for turn in range(start_turn, end_turn):
            is_last_turn = turn == end_turn - 1
            n_bytes = (turn + 1) * ID_BYTES
            needs_hash = subtree.is_partial or (is_last_turn and node.value is not None)
            prefix_hash = (
                hashlib.md5(first.key[:n_bytes]).digest() if needs_hash else None
            )
            totals = (
                subtree.n_convs - subtree.has_fence,
                (subtree.n_children if is_last_turn else 1)
                - (subtree.has_fence and n_bytes < len(fence.key)),
                subtree.n_leaves - (subtree.has_fence and not fence.goes_on),
                saved_tokens,
            )
            id_fields = (first.conv_id, first.start + turn, parent_conv_id)
            yield *id_fields, *totals, turn == 0, subtree.is_partial, prefix_hash, parent_hash
            saved_tokens -= (subtree.n_convs - 1) * first.sizes[turn]
            parent_conv_id = first.conv_id
            parent_hash = prefix_hash if subtree.is_partial else None
        nearest_turn_nodes[i] = parent_conv_id, parent_hash

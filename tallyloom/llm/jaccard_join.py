"""Exact Jaccard similarity self-join using grouped prefix filtering (Bouros, Ge and Mamoulis, "GroupJoin", VLDB 2012).

With shingles sorted by ascending frequency, two sets can match only if their short prefixes overlap. Identical
sets are deduplicated into equivalence classes, and classes with the same size and prefix are grouped. Groups are
packed into blocks of bounded size, and each pair of blocks that share a prefix shingle forms a tile. Within a tile,
group pairs are filtered, then expanded into their members and verified. Candidate pairs are never shuffled, and a
very large cluster of near-duplicates is split into many evenly sized tiles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.llm.batches import (
    Batches,
    add_text_columns,
    flatten_lists,
    list_offsets,
    materialize,
)
from tallyloom.llm.columns import document_key
from tallyloom.llm.shingles import (
    SET_KEY,
    SimilarityConfig,
    fingerprint,
    find_isolated_sets,
    iter_shingle_sets,
)
from tallyloom.llm.tokens import distinct, positions_in
from tallyloom.operators.experiments.clusters import (
    EDGES_PER_CHUNK,
    connected_components,
)
from tallyloom.operators.joins import (
    join_group_summary,
    find_hot_keys_from_counts,
    lookup_join,
)
from tallyloom.operators.ranking import top_k
from tallyloom.sources.reuse import repartition_by_keys

SHINGLES_PER_BLOCK = 2**18
CLASSES_PER_BLOCK = 512


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `n_links` (the number of
    documents it matches directly).

    Text is tokenized on ASCII whitespace and A-Z are lowercased. Null or empty text has no shingles and matches
    nothing. Duplicate rows match each other and each produce an output row. A row with a null id is matched
    normally but never supplies the component id. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(documents, similarity).select(
        "doc_id",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct shingle sets with their `jaccard` similarity.

    Each set is represented by its smallest document id, in column `low` or `high`.
    """
    _, classes = _build_equivalence_classes(documents, similarity)

    def emit_pairs(batches: Batches) -> Batches:
        for left, right, overlaps in _verify_tiles(batches, similarity):
            rows, columns = np.nonzero(np.triu(overlaps) if left is right else overlaps)
            overlap = overlaps[rows, columns]
            jaccard = overlap / (left.sizes[rows] + right.sizes[columns] - overlap)
            yield pa.record_batch(
                {
                    "a": left.doc_ids.take(rows),
                    "b": right.doc_ids.take(columns),
                    "jaccard": jaccard,
                }
            )

    pairs = _build_tiles(documents, classes, similarity).mapInArrow(
        emit_pairs, "a bigint, b bigint, jaccard double"
    )
    return pairs.select(
        least("a", "b").alias("low"), greatest("a", "b").alias("high"), "jaccard"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each component.

    Columns are unchanged. Rows whose text has no words are always kept.
    """
    key_stats = (
        _assign_components(documents, similarity)
        .filter(col("leader").isNotNull())
        .groupBy("key")
    )
    key_stats = key_stats.agg(
        bool_and(col("key") == col("leader.key")).alias("leads"),
        count("*").alias("repeats"),
    )
    keyed = documents.select(struct("*").alias("document"), document_key().alias("key"))
    flagged = join_group_summary(
        keyed, key_stats.filter("NOT leads OR repeats > 1"), ["key"], "left"
    )
    deduped_leaders = top_k(
        flagged.filter("leads"), ["key"], [md5(to_json("document"))], 1
    )
    return (
        flagged.filter(col("leads").isNull())
        .select("document.*")
        .union(deduped_leaders.select("document.*"))
    )


def _build_equivalence_classes(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Group documents with identical shingle sets into equivalence classes.

    Returns the documents with their `SET_KEY`, and one row per distinct non-empty set with its document count
    (`copies`) and representative document (`first`).
    """

    def compute_set_keys(texts: list[bytes]) -> Iterator[tuple]:
        return (
            (fingerprint(shingles), len(shingles))
            for shingles in iter_shingle_sets(texts, similarity.shingle_words)
        )

    keyed = documents.select(
        col("doc_id").cast("bigint"), document_key().alias("key"), "text"
    )
    members = materialize(
        add_text_columns(
            keyed,
            "text",
            "fingerprint bigint, n_shingles bigint",
            compute_set_keys,
            ["doc_id", "key"],
        )
    )
    first_doc = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    ).alias("first")
    classes = (
        members.filter("n_shingles > 0")
        .groupBy(*SET_KEY)
        .agg(first_doc, count("*").alias("copies"))
    )
    return members, materialize(
        classes.withColumn("node", monotonically_increasing_id())
    )


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all documents with `n_links` and their component's representative (`leader`), both null if unmatched."""
    members, classes = _build_equivalence_classes(documents, similarity)

    def summarize_tiles(batches: Batches) -> Batches:
        for batch in batches:
            summaries = [
                _summarize_tile(*tile) for tile in _verify_tiles([batch], similarity)
            ]
            yield pa.record_batch(
                list(np.hstack(summaries)), names=["node", "root", "n_links"]
            )

    tiles = _build_tiles(documents, classes, similarity)
    tile_summaries = materialize(
        tiles.mapInArrow(summarize_tiles, "node bigint, root bigint, n_links bigint")
    )
    edges = tile_summaries.filter("node != root").select(
        col("root").alias("low"), col("node").alias("high")
    )
    roots = connected_components(
        edges.coalesce(math.ceil((edges.count() + 1) / EDGES_PER_CHUNK))
    )
    linked_nodes = (
        tile_summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node")
    )
    matched = classes.join(linked_nodes, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    matched = materialize(
        matched.withColumns({"root": coalesce("root", "node"), "n_links": n_links})
    )
    with_leader = join_group_summary(
        matched, matched.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
    )
    return join_group_summary(
        members, with_leader.select(*SET_KEY, "leader", "n_links"), SET_KEY, "left"
    )


def _build_frequency_ordered_sets(
    documents: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate classes, each with its `shared` shingles sorted by ascending frequency.

    Shingles unique to one class would sort first and cannot match anything. They are dropped, so the remaining
    prefix is the first `prefix_length` shared shingles.
    """

    def extract_shingles(texts: list[bytes]) -> Iterator[tuple]:
        return (
            (shingles,)
            for shingles in iter_shingle_sets(texts, similarity.shingle_words)
        )

    isolated = find_isolated_sets(
        documents, similarity, classes.agg(F.sum("n_shingles")).first()[0] or 0
    )
    candidates = materialize(classes.join(isolated, SET_KEY, "left_anti"))
    texts = documents.select(document_key().alias("key"), "text")
    texts = lookup_join(texts, candidates.select("first.key", "node"), ["key"], "inner")
    sets = add_text_columns(
        texts, "text", "shingles array<bigint>", extract_shingles, ["node"]
    )
    postings = materialize(sets.dropDuplicates(["node"])).select(
        "node", explode("shingles").alias("shingle")
    )
    counts = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    postings = lookup_join(
        postings,
        counts,
        ["shingle"],
        "inner",
        lambda: find_hot_keys_from_counts(counts, ["shingle"]),
    )
    # Pack the shingle's log frequency into the top byte of its hash, so a plain numeric sort puts rare shingles first.
    sort_key = shiftleft(floor(3 * log2("count")) - 128, 56) + shiftrightunsigned(
        "shingle", 8
    )
    ordered = repartition_by_keys(
        postings.select("node", sort_key.alias("ranked")), "node"
    ).groupBy("node")
    ordered = ordered.agg(sort_array(collect_list("ranked")).alias("shared")).join(
        candidates, "node"
    )
    min_overlap = floor((col("n_shingles") * similarity.min_percent + 99) / 100)
    prefix_length = (
        (F.size("shared") - min_overlap + 1).cast("int").alias("prefix_length")
    )
    ordered = ordered.select(
        "node", "first.doc_id", "n_shingles", "copies", "shared", prefix_length
    )
    return materialize(ordered.filter("prefix_length > 0"))


def _build_tiles(
    documents: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per tile with the classes of its `left` and `right` blocks. `right` is null for a self-join."""
    prefix = F.slice("shared", 1, col("prefix_length"))
    load = greatest(F.size("shared") / SHINGLES_PER_BLOCK, lit(1 / CLASSES_PER_BLOCK))
    sets = _build_frequency_ordered_sets(documents, classes, similarity)
    sets = sets.withColumns(
        {"prefix": prefix, "group": xxhash64("n_shingles", prefix), "load": load}
    )
    salt = pmod(
        xxhash64("group", pmod(xxhash64("node"), col("group_pieces"))), col("pieces")
    )
    assigned = join_group_summary(
        sets, _assign_group_anchors(sets), ["group"]
    ).withColumn("block", xxhash64("anchor", salt))
    member = struct("node", "doc_id", "n_shingles", "copies", "shared", "prefix_length")
    blocks = assigned.groupBy("block").agg(
        collect_list(member).alias("members"),
        array_distinct(flatten(collect_list("prefix"))).alias("prefixes"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    )
    blocks = materialize(blocks)
    prefix_index = blocks.select(
        "block", "smallest", "largest", explode("prefixes").alias("shingle")
    )
    pairs = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b").hint("merge"), "shingle")
        .filter("a.block < b.block")
    )
    for alias, other_alias in ("ab", "ba"):
        pairs = pairs.filter(
            100 * col(f"{alias}.largest")
            >= similarity.min_percent * col(f"{other_alias}.smallest")
        )
    pairs = (
        pairs.select("a.block", "b.block").toDF("left_block", "right_block").distinct()
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            blocks.select("block", "members").toDF(f"{side}_block", side).hint("merge"),
            f"{side}_block",
        )
    self_pairs = blocks.filter(F.size("members") > 1).select(
        col("members").alias("left")
    )
    return pairs.select("left", "right").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _assign_group_anchors(sets: DataFrame) -> DataFrame:
    """Anchor each group to its prefix shingle shared by the most groups, so its candidates fall in few blocks.

    Groups with the same anchor are spread over `pieces` blocks. Only large groups are split, into `group_pieces` parts.
    """
    groups = materialize(
        sets.groupBy("group", "prefix").agg(F.sum("load").alias("load"))
    )
    postings = groups.select("group", "load", explode("prefix").alias("shingle"))
    postings = join_group_summary(
        postings, postings.groupBy("shingle").count(), ["shingle"]
    )
    anchor = F.max(struct("count", "shingle")).shingle.alias("anchor")
    anchored = materialize(
        postings.groupBy("group").agg(anchor, F.max("load").alias("load"))
    )
    anchored = join_group_summary(
        anchored,
        anchored.groupBy("anchor").agg(ceil(F.sum("load")).alias("pieces")),
        ["anchor"],
    )
    return anchored.select(
        "group", "anchor", "pieces", ceil(col("load") * 8).alias("group_pieces")
    )


class _Block(NamedTuple):
    """A block's equivalence classes in columnar form. Class i has the shingles `shared[bounds[i]:bounds[i + 1]]`."""

    nodes: np.ndarray
    doc_ids: pa.Array
    sizes: np.ndarray
    copies: np.ndarray
    prefix_lengths: np.ndarray
    shared: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Block":
        nodes, doc_ids, sizes, copies, shared, prefix_lengths = members.flatten()
        numeric_fields = sizes.to_numpy(), copies.to_numpy(), prefix_lengths.to_numpy()
        return cls(
            nodes.to_numpy(),
            doc_ids,
            *numeric_fields,
            flatten_lists(shared),
            list_offsets(shared),
        )

    def groups(self) -> list[list[int]]:
        """Return the class indices grouped by set size and prefix."""
        groups = defaultdict(list)
        for member, (size, start, length) in enumerate(
            zip(self.sizes, self.bounds, self.prefix_lengths)
        ):
            groups[size, self.shared[start : start + length].tobytes()].append(member)
        return list(groups.values())

    def bitmaps(self, universe: np.ndarray) -> np.ndarray:
        """Encode each class's full set and its prefix as bitmaps over the sorted `universe`."""
        positions = positions_in(universe, self.shared)
        width = len(universe) // 64 + 1
        bitmaps = np.empty((2, len(self.nodes), width), np.uint64)
        for member, (start, end, length) in enumerate(
            zip(self.bounds, self.bounds[1:], self.prefix_lengths)
        ):
            bits = np.zeros((2, 64 * width), bool)
            bits[0, positions[start:end]] = bits[
                1, positions[start : start + length]
            ] = True
            bits[:, -1] = False
            bitmaps[:, member] = np.packbits(bits, axis=1).view(np.uint64)
        return bitmaps


def _verify_tiles(
    tiles: Batches, similarity: SimilarityConfig
) -> Iterator[tuple[_Block, _Block, np.ndarray]]:
    for batch in tiles:
        for left_members, right_members in zip(batch["left"], batch["right"]):
            left = _Block.of(left_members.values)
            right = _Block.of(right_members.values) if right_members.is_valid else left
            yield left, right, _compute_overlaps(left, right, similarity.min_percent)


def _compute_overlaps(left: _Block, right: _Block, min_percent: int) -> np.ndarray:
    """Return the matrix of intersection sizes between left and right classes, with 0 for non-matching pairs."""
    universe = distinct(min(left.shared, right.shared, key=len))
    left_sets, left_prefixes = left.bitmaps(universe)
    right_sets, right_prefixes = (
        (left_sets, left_prefixes) if left is right else right.bitmaps(universe)
    )
    right_groups = right.groups()
    representatives = [group[0] for group in right_groups]
    sizes = right.sizes[representatives]
    prefixes = right_prefixes[representatives]
    right_members = np.concatenate(right_groups)
    group_sizes = np.array([len(group) for group in right_groups])
    overlaps = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    for group in left.groups():
        size = left.sizes[group[0]]
        is_candidate = 100 * np.minimum(size, sizes) >= min_percent * np.maximum(
            size, sizes
        )
        is_candidate[is_candidate] = (
            prefixes[is_candidate] & left_prefixes[group[0]]
        ).any(axis=1)
        candidates = right_members[np.repeat(is_candidate, group_sizes)]
        for member in group:
            overlap = np.bitwise_count(right_sets[candidates] & left_sets[member]).sum(
                axis=1, dtype=np.int64
            )
            overlaps[member, candidates] = overlap * (
                100 * overlap
                >= min_percent * (size + right.sizes[candidates] - overlap)
            )
    if left is right:
        np.fill_diagonal(overlaps, 0)
    return overlaps


def _summarize_tile(left: _Block, right: _Block, overlaps: np.ndarray) -> np.ndarray:
    """Return a tile's matched nodes, each with its smallest reachable node in the tile and matching document count."""
    rows, columns = np.nonzero(overlaps)
    nodes, copies = left.nodes, left.copies
    if left is not right:
        rows, columns = np.append(rows, columns + len(nodes)), np.append(
            columns + len(nodes), rows
        )
        nodes = np.append(nodes, right.nodes)
        copies = np.append(copies, right.copies)
    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    while (roots[rows] != roots[columns]).any():
        np.minimum.at(roots, rows, roots[columns])
    np.add.at(n_links, rows, copies[columns])
    return np.array([nodes, roots, n_links])[:, n_links > 0]

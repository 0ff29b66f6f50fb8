"""Near-duplicate detection using a chosen-path similarity join on MinHash signatures and connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tideline.llm.chosen_path import PLANNED_STEPS, ChosenPath
from tideline.llm.components import find_connected_components
from tideline.llm.frames import (
    salted_join,
    store,
    stores_only_its_result,
    prepare_texts,
)

# Maximum tree depth. Nodes that are still oversized at this depth are compared exhaustively, in block pairs.
_MAX_STEPS = 16


@stores_only_its_result
def near_duplicates(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """Cluster documents into connected components of similar pairs. See ``ChosenPath`` for similarity and recall.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (whether the two ids are equal). Every edge is verified on the full sets of 64-bit shingle hashes.

    Words are compared with A-Z lowercased. A text shorter than a shingle counts as one shingle; a null text,
    or one without words, matches nothing. Rows are deduplicated by id and null ids are dropped. Other columns
    are ignored, and empty input gives an empty result.

    Identical shingle sets are deduplicated before the join. No task gets more than about one leaf of documents,
    and a leaf of n documents yields fewer than n edges, so a large duplicate cluster never expands into all pairs.
    """
    texts = prepare_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature binary, weight int"
    sketches = store(texts.mapInArrow(join.sketch, schema), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    first_doc = F.min(struct("doc_id", "weight", "signature")).alias("first")
    shingle_sets = (
        non_empty.groupBy("digest")
        .agg(first_doc, count("*").alias("size"))
        .select("digest", "size", "first.*")
    )
    shingle_sets = store(shingle_sets, "distinct-sets")

    roots = find_connected_components(
        reduce(DataFrame.union, _find_similarity_edges(shingle_sets, texts, join))
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    components = store(
        shingle_sets.join(roots, "doc_id", "left").select(
            "digest", "size", component_id
        ),
        "components",
    )
    clustered = salted_join(
        non_empty.select("doc_id", "n_shingles", "digest"), components, "digest"
    )
    empty_docs = sketches.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", "doc_id"
    )
    result = clustered.select("doc_id", "n_shingles", "component_id").union(empty_docs)
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def _find_similarity_edges(
    shingle_sets: DataFrame, texts: DataFrame, join: ChosenPath
) -> list[DataFrame]:
    """Return edge tables that preserve the connectivity of the similar pairs.

    Each tree level separates some similar pairs, so documents in nodes deeper than planned get extra trees,
    as many as the depth requires. These are capped at the depth of the initial trees, so that number stays sufficient.
    """
    initial_trees = range(1, join.trees() + 1)
    edges, branched = _traverse_trees(
        shingle_sets, texts, join, initial_trees, _MAX_STEPS
    )
    depth = len(branched) + 1
    if depth > PLANNED_STEPS and (num_extra := join.extra_trees(depth)):
        deep_sets = store(
            shingle_sets.join(
                branched[PLANNED_STEPS - 1].select("doc_id"), "doc_id", "left_semi"
            ),
            "deep-sets",
        )
        edges += _traverse_trees(
            deep_sets,
            texts,
            join,
            range(initial_trees.stop, initial_trees.stop + num_extra),
            depth,
        )[0]
        roots = find_connected_components(reduce(DataFrame.union, edges))
        unmatched_blocks = _build_unmatched_blocks(
            branched[0], roots, join.leaf_size // 2
        )
        return [
            roots,
            _compare(
                unmatched_blocks,
                shingle_sets.select("doc_id", "signature"),
                texts,
                join,
            ),
        ]
    return edges


def _traverse_trees(
    shingle_sets: DataFrame,
    texts: DataFrame,
    join: ChosenPath,
    trees: range,
    max_steps: int,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Traverse all ``trees`` level by level. Return their edges and the members of the nodes that branched per level.

    An oversized node is usually a cluster of duplicates, which branching would rarely split, so its members are
    first compared with one pivot. Those connected to it are marked ``settled``. If only a few remain unmatched,
    they are compared with all members and the node is complete; otherwise the node branches.
    """
    block_size = join.leaf_size // 2
    signatures = shingle_sets.select("doc_id", "signature")
    edge_dfs = []
    roots = expr(f"sequence({trees[0]}L, {trees[-1]}L)")
    frontier = shingle_sets.select(
        "doc_id", "weight", "signature", roots.alias("nodes")
    )
    branched = []
    for step in range(1, max_steps + 1):
        members = _find_shared_nodes(
            frontier.mapInArrow(join.branch, "doc_id long, weight int, node long")
        )
        oversized = members.filter(col("load") > join.leaf_size).select(
            "node", "doc_id", "weight", "pivot"
        )
        leaves = members.filter(col("load") <= join.leaf_size).select(
            "node", "doc_id", lit(False).alias("settled")
        )
        if oversized.isEmpty():
            edge_dfs.append(_compare(leaves, signatures, texts, join))
            break
        texts = store(
            texts.join(members.select("doc_id").distinct(), "doc_id"), "member-texts"
        )
        edges = _compare(
            leaves.union(_build_pivot_blocks(oversized, block_size)),
            signatures,
            texts,
            join,
        )
        edge_dfs.append(edges)
        unresolved = _find_unresolved_nodes(oversized, edges, block_size)
        is_terminal = (col("loose_blocks") == 1) | lit(step == max_steps)
        if not unresolved.filter(is_terminal).isEmpty():
            edge_dfs.append(
                _compare(
                    _build_block_pairs(unresolved.filter(is_terminal)),
                    signatures,
                    texts,
                    join,
                )
            )
        if unresolved.filter(~is_terminal).isEmpty():
            break
        paths = (
            unresolved.filter(~is_terminal)
            .groupBy("doc_id", "weight")
            .agg(collect_list("node").alias("nodes"))
        )
        frontier = paths.join(signatures, "doc_id")
        branched.append(
            unresolved.filter(~is_terminal).select("node", "doc_id", "weight")
        )
    return edge_dfs, branched


def _build_unmatched_blocks(
    members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Build leaves pairing an oversized node's ``members`` with the few that deep trees left outside its component."""
    with_roots = members.join(roots, "doc_id", "left")
    nodes = with_roots.groupBy("node").agg(
        count("*").alias("size"), F.min(coalesce("root", "doc_id")).alias("pivot")
    )
    unresolved = _find_unresolved_nodes(
        salted_join(members, store(nodes, "nodes"), "node"), roots, block_size
    )
    return _build_block_pairs(unresolved.filter("loose_blocks = 1"))


def _find_shared_nodes(paths: DataFrame) -> DataFrame:
    """Return the members of multi-document nodes, with each node's ``load`` (total weight) and ``pivot`` (min id)."""
    paths = store(paths, "paths")
    nodes = paths.groupBy("node").agg(
        count("*").alias("size"),
        F.sum("weight").alias("load"),
        F.min("doc_id").alias("pivot"),
    )
    return store(
        salted_join(paths, store(nodes.filter("size > 1"), "nodes"), "node"), "members"
    )


def _compare(
    leaves: DataFrame, signatures: DataFrame, texts: DataFrame, join: ChosenPath
) -> DataFrame:
    """Return the verified edges within each leaf. Texts are joined only to groups that pass the signature filter."""

    def deduplicate_groups(df: DataFrame) -> DataFrame:
        """Drop duplicate member lists, which different trees often produce."""
        return df.select("members").distinct().withColumn("node", xxhash64("members"))

    def join_and_partition(members: DataFrame, details: DataFrame) -> DataFrame:
        return (
            members.join(details, "doc_id")
            .repartition("node")
            .sortWithinPartitions("node", "doc_id")
        )

    leaf_groups = leaves.groupBy("node").agg(
        sort_array(collect_set(struct("doc_id", "settled"))).alias("members")
    )
    with_signatures = join_and_partition(
        deduplicate_groups(leaf_groups).select("node", inline("members")), signatures
    )
    candidate_groups = deduplicate_groups(
        with_signatures.mapInArrow(join.screen, "members array<long>")
    )
    candidates = join_and_partition(
        candidate_groups.select("node", explode("members").alias("doc_id")), texts
    )
    return store(
        candidates.mapInArrow(join.confirm, "doc_id long, root long").distinct(),
        "confirmed",
    )


def _build_pivot_blocks(oversized: DataFrame, block_size: int) -> DataFrame:
    """Build leaves that each contain a pivot and one block of the members of its nodes."""
    pivot_members = store(
        oversized.select("pivot", "doc_id", "weight").distinct(), "followers"
    )
    num_blocks = _count_blocks(lit(True), block_size).alias("blocks")
    pivots = pivot_members.groupBy("pivot").agg(count("*").alias("size"), num_blocks)
    return salted_join(pivot_members, store(pivots, "pivots"), "pivot").select(
        xxhash64("pivot", _assign_block("blocks")),
        explode(array("pivot", "doc_id")),
        lit(False),
    )


def _find_unresolved_nodes(
    oversized: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Return all members of oversized nodes with unmatched members, marking those linked to the pivot ``settled``."""
    with_roots = oversized.join(
        edges.select("doc_id", col("root").alias("pivot"), "root"),
        ["doc_id", "pivot"],
        "left",
    )
    is_matched = (coalesce("root", "doc_id") == col("pivot")).alias("settled")
    flagged = store(
        with_roots.select("node", "doc_id", "weight", is_matched), "settled"
    )
    nodes = flagged.groupBy("node").agg(
        count("*").alias("size"),
        _count_blocks(~col("settled"), block_size).alias("loose_blocks"),
        _count_blocks(col("settled"), block_size).alias("settled_blocks"),
    )
    return store(
        salted_join(flagged, store(nodes.filter("loose_blocks > 0"), "nodes"), "node"),
        "unfinished",
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build leaves pairing each unmatched block with every block of its node. Unmatched blocks are numbered first."""
    num_unmatched = col("loose_blocks")
    is_matched = col("settled")
    block_id = when(
        is_matched, num_unmatched + _assign_block("settled_blocks")
    ).otherwise(_assign_block("loose_blocks"))
    num_partners = when(is_matched, num_unmatched).otherwise(
        num_unmatched + col("settled_blocks")
    )
    paired = members.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    leaf_id = xxhash64(
        "node", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return paired.select(leaf_id.alias("node"), "doc_id", "settled")


def _count_blocks(counts: Column, block_size: int) -> Column:
    return ceil(F.sum(when(counts, col("weight")).otherwise(0)) / block_size)


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks_col)

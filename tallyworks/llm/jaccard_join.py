"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Identical texts are collapsed into one node. Nodes are joined on the signatures of their sketches, each using only
   as many of its rarest signatures as the pigeonhole principle requires.
2. The smallest node with a given signature is that signature's pivot, and all nodes with a signature of the same pivot
   form its neighbourhood. Every similar pair shares a neighbourhood, yet a node needs only one row per pivot rather
   than one per neighbour.
3. Neighbourhoods are split into blocks of bounded size. Each task processes a tile (a pair of blocks), prunes pairs by
   the Hamming distance of their sketches and verifies the rest against their shingle sets.

When clustering, tiles emit only edges that merge components, and a first pass compares only adjacent blocks. This
connects a large cluster of near-duplicates in linear time, and its members are not compared with each other again.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.arrays import Ragged
from tallyworks.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    pack_row,
    make_text_udf,
    unpack_row,
)
from tallyworks.llm.parity import JaccardSimilarity
from tallyworks.llm.recurring import find_duplicate_keys
from tallyworks.llm.steps import Workspace, workspace
from tallyworks.operators.components import connected_components, build_star_edges
from tallyworks.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_keys, skew_join
from tallyworks.sources.storage import materialize, materialize_with_metrics

# Target number of nodes per block. A node counts as one extra node for every ``NODE_SHINGLES`` shingles in its set.
BLOCK_NODES = 128
NODE_SHINGLES = 4096

# The graph is contracted across the cluster until at most this many edges remain, about 20 MB in a single task.
MAX_LINKS_IN_TASK = 200_000


class _CandidateTables(NamedTuple):
    """Materialized tables: all distinct ``texts``, the candidates' shingle ``sets``, and each pivot's ``members``."""

    work: Workspace
    texts: DataFrame
    sets: DataFrame
    members: DataFrame


def near_copy_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text that is null or has no words has 0 shingles and forms a singleton. Rows are matched on text regardless of id,
    so duplicate rows get the same result. ``component_id`` is null only if every id in the component is null.
    """
    count_shingles = make_text_udf(
        lambda texts: pa.array(similarity.sets(texts).lengths), "long"
    )
    keyed_docs = docs.select(
        "doc_id",
        count_shingles("text").alias("n_shingles"),
        fingerprint("text").alias("text_id"),
    )
    grouped = skew_join(
        keyed_docs, _select_representatives(docs, similarity, block), "text_id", "left"
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each ``near_copy_groups`` component.

    Ties are broken by text fingerprint. Rows with no words are always kept.
    """
    packed = pack_row(docs, text_id=fingerprint("text"))
    representatives = _select_representatives(docs, similarity, block)
    is_representative = (col("text_id") == col("keeper.text_id")) & col(
        "row.doc_id"
    ).eqNullSafe(col("keeper.doc_id"))
    deduped = (
        skew_join(packed, representatives, "text_id")
        .where(is_representative)
        .drop("keeper")
        .dropDuplicates(["text_id"])
    )
    return unpack_row(
        skew_join(packed, representatives, "text_id", "left_anti").unionByName(deduped)
    )


def similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block: int = BLOCK_NODES,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``left_id``, ``right_id``, ``n_shared`` and ``n_union``.

    Each text is identified by its smallest document id, and ``left_id`` is the smaller of the pair. Unlike with
    ``near_copy_groups``, the output is quadratic in the size of a near-duplicate cluster.
    """
    with _generate_candidates(docs, similarity) as candidates:
        texts, edges = candidates.texts, _find_all_edges(candidates, similarity, block)
        for side in ("a", "b"):
            edges = skew_join(
                edges,
                texts.select(
                    col("text_id").alias(side), col("first").alias(f"of_{side}")
                ),
                side,
            )
        left_id = least("of_a", "of_b")["doc_id"]
        right_id = greatest("of_a", "of_b")["doc_id"]
        return materialize(
            edges.select(
                left_id.alias("left_id"),
                right_id.alias("right_id"),
                "n_shared",
                "n_union",
            )
        )


def count_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``representative_id`` (the id of its text in ``similar_pairs``) and ``n_links``.

    ``n_links`` is the number of other rows similar to it. Exact duplicates and repeated rows are counted without
    enumerating their pairs. A text that is null or has no words has no links and is its own representative. Rows with
    null ids are counted like any other.
    """
    with _generate_candidates(docs, similarity) as candidates:
        texts = candidates.texts
        edges = _find_all_edges(candidates, similarity, block)
        symmetric_edges = edges.select(
            stack(lit(2), "a", "b", "b", "a").alias("text_id", "partner")
        )
        weighted_edges = skew_join(
            symmetric_edges,
            texts.select(col("text_id").alias("partner"), "rows"),
            "partner",
        )
        degrees = texts.join(
            weighted_edges.groupBy("text_id").agg(F.sum("rows").alias("partners")),
            "text_id",
            "left",
        )
        degree = col("rows") - 1 + zeroifnull("partners")
        degrees = materialize(
            degrees.select("text_id", "first", degree.alias("others"))
        )
    joined = skew_join(
        docs.select("doc_id", fingerprint("text").alias("text_id")),
        degrees,
        "text_id",
        "left",
    )
    representative = coalesce("first.doc_id", "doc_id")
    return joined.select(
        "doc_id",
        representative.alias("representative_id"),
        zeroifnull("others").alias("n_links"),
    )


def _find_all_edges(
    candidates: _CandidateTables, similarity: JaccardSimilarity, block: int
) -> DataFrame:
    """Return one edge for each pair of similar texts ``a`` and ``b``."""
    ws, _, shingle_sets, members = candidates
    nodes = skew_join(
        members, _init_components(shingle_sets, block), "text_id"
    ).withColumn("settled", lit(False))
    return _find_verified_edges(
        _all_tiles(ws.store(nodes)), shingle_sets, similarity, spanning=False
    ).distinct()


@contextmanager
def _generate_candidates(
    docs: DataFrame, similarity: JaccardSimilarity
) -> Iterator[_CandidateTables]:
    non_blank = docs.where(col("text").rlike(WORD_PATTERN)).select(
        "doc_id", "text", fingerprint("text").alias("text_id")
    )
    first_doc = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    )
    with workspace(docs.sparkSession) as ws:
        text_stats = non_blank.groupBy("text_id").agg(
            first_doc.alias("first"),
            count("*").alias("rows"),
            F.sum(octet_length("text")).alias("bytes"),
        )
        texts, metrics = ws.measure(text_stats, bytes=F.sum("bytes"))

        # Signatures unique to one text are the rarest, so the ``spare`` ones to skip are the most frequent shared ones.
        signatures = find_duplicate_keys(
            non_blank, similarity.signatures, ["band", "spare"], metrics["bytes"]
        )
        sketch_window = Window.partitionBy("text_id", "band")
        signatures = ws.store(
            signatures.withColumn("recurring", count("*").over(sketch_window)).where(
                "recurring > spare"
            )
        )
        with_counts = skew_join(
            signatures, signatures.groupBy("key").agg(count("*").alias("uses")), "key"
        )
        ranked = with_counts.withColumn(
            "place", row_number().over(sketch_window.orderBy(desc("uses"), "key"))
        )
        probes = ws.store(ranked.where("place > spare").select("key", "text_id"))
        members = ws.store(
            build_star_edges(probes, "text_id", "key")
            .toDF("text_id", "pivot")
            .distinct()
        )

        nodes = ws.store(members.select("text_id").distinct())
        node_texts = (
            prefilter_by_keys(non_blank, nodes, ["text_id"])
            .select("text_id", "text")
            .dropDuplicates(["text_id"])
        )
        shingles_udf = make_text_udf(
            lambda chunk: similarity.sets(chunk).to_arrow(), "array<long>"
        )
        shingle_sets = node_texts.join(nodes, "text_id").select(
            "text_id", shingles_udf("text").alias("shingles")
        )
        yield _CandidateTables(
            ws,
            texts,
            ws.store(shingle_sets.withColumn("size", size("shingles"))),
            members,
        )


def _select_representatives(
    docs: DataFrame, similarity: JaccardSimilarity, block: int
) -> DataFrame:
    """Map each ``text_id`` in a multi-row component to ``keeper``, its representative's ``doc_id`` and ``text_id``."""
    with _generate_candidates(docs, similarity) as (ws, texts, shingle_sets, members):
        nodes = _init_components(shingle_sets, block)
        tiles = _build_adjacent_tiles(ws.store(skew_join(members, nodes, "text_id")))
        nodes = _merge_components(
            ws,
            nodes,
            _find_verified_edges(tiles, shingle_sets, similarity, spanning=True),
        )

        unresolved, metrics = ws.measure(
            _filter_unresolved_members(skew_join(members, nodes, "text_id")),
            rows=count("*"),
        )
        if metrics["rows"]:
            unresolved_sets = prefilter_by_keys(shingle_sets, unresolved, ["text_id"])
            nodes = _merge_components(
                ws,
                nodes,
                _find_verified_edges(
                    _all_tiles(unresolved), unresolved_sets, similarity, spanning=True
                ),
            )

        labelled = texts.join(nodes, "text_id", "left").where(
            "rows > 1 or component is not null"
        )
        labelled = labelled.withColumn("component", coalesce("component", "text_id"))
        representatives = labelled.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("rows").alias("members")
        )
        representatives = skew_join(
            labelled, representatives.where("members > 1"), "component"
        ).select("text_id", "keeper")
        representatives, metrics = materialize_with_metrics(
            representatives, texts=count("*")
        )
    # Each row is about ten times the size of the keys that the broadcast threshold assumes.
    return (
        broadcast(representatives)
        if metrics["texts"] <= MAX_BROADCAST_KEYS // 10
        else representatives
    )


def _init_components(shingle_sets: DataFrame, block: int) -> DataFrame:
    """Assign each text its own ``component`` and a ``load``, the fraction of a block that it occupies."""
    load = (1 + floor(col("size") / NODE_SHINGLES)).cast("decimal(12, 0)") / block
    return shingle_sets.select(
        "text_id",
        col("text_id").alias("component"),
        load.cast("decimal(18, 6)").alias("load"),
    )


def _merge_components(ws: Workspace, nodes: DataFrame, links: DataFrame) -> DataFrame:
    merged = connected_components(links, _compute_merge_targets, MAX_LINKS_IN_TASK)
    merged = merged.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    relabelled = skew_join(nodes, merged, "component", "left")
    return ws.store(
        relabelled.select(
            "text_id", coalesce("merged", "component").alias("component"), "load"
        )
    )


def _compute_merge_targets(links: DataFrame) -> DataFrame:
    """Map all connected nodes to the same ``target``. Runs in a single task, so the edge count must be bounded."""

    def union_find(edges: pa.Table) -> pa.Table:
        nodes = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        endpoints = nodes.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes.dictionary))
        while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while np.any(roots != roots[roots]):
                roots = roots[roots]
        return pa.table(
            {"node": nodes.dictionary, "target": nodes.dictionary.take(roots)}
        )

    return (
        links.withColumn("graph", lit(0))
        .groupBy("graph")
        .applyInArrow(union_find, "node binary, target binary")
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that span multiple tiles and still contain multiple components.

    Members of the largest component are flagged as ``settled`` and need not be compared with each other.
    """
    components = members.groupBy("pivot", "component").agg(F.sum("load").alias("load"))
    pivots = components.groupBy("pivot").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ((count("*") > 1) & (F.sum("load") > 2)).alias("open"),
    )
    unresolved = skew_join(members, pivots.where("open"), "pivot")
    return unresolved.select(
        *members.columns, (col("component") == col("largest")).alias("settled")
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("pivot", "text_id"), col(num_blocks_col))


def _block_count(load: Column) -> Column:
    return coalesce(ceil(F.sum(load)).cast("long"), lit(0))


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block with the next. A neighbourhood of one or two blocks forms a single tile."""
    with_counts = skew_join(
        members,
        members.groupBy("pivot").agg(_block_count(col("load")).alias("blocks")),
        "pivot",
    )
    block_id = _assign_block("blocks")
    tiles = with_counts.withColumn(
        "low", explode(array(block_id - 1, block_id))
    ).withColumn("high", col("low") + 1)
    return tiles.where(col("low").between(0, greatest(col("blocks") - 2, lit(0))))


def _all_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a neighbourhood, except pairs where both are ``settled``."""
    is_settled = col("settled")
    block_counts = members.groupBy("pivot").agg(
        _block_count(when(~is_settled, col("load"))).alias("loose"),
        _block_count(when(is_settled, col("load"))).alias("firm"),
    )
    block_id = when(is_settled, col("loose") + _assign_block("firm")).otherwise(
        _assign_block("loose")
    )
    num_paired_blocks = when(is_settled, col("loose")).otherwise(
        col("loose") + col("firm")
    )
    blocks = (
        skew_join(members, block_counts, "pivot")
        .withColumn("own", block_id)
        .repartition("pivot", "text_id")
    )
    tiles = blocks.withColumn(
        "other", explode(sequence(lit(0).cast("long"), num_paired_blocks - 1))
    )
    tiles = tiles.where("other != own or loose + firm = 1")
    return tiles.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    )


def _find_verified_edges(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    spanning: bool,
) -> DataFrame:
    """Return the verified edges within each tile, as pairs of components ``a`` and ``b``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        shingles = Ragged.from_arrow(tile["shingles"])
        components = tile["component"].combine_chunks()
        shingles = Ragged(shingles.values.view(np.uint64), shingles.bounds)
        edges = similarity.links(
            shingles, components.dictionary_encode().indices.to_numpy(), spanning
        )
        a, b, n_shared = np.array(list(edges), np.int64).reshape(-1, 3).T
        n_union = shingles.lengths[a] + shingles.lengths[b] - n_shared
        return pa.table(
            {
                "a": components.take(a),
                "b": components.take(b),
                "n_shared": n_shared,
                "n_union": n_union,
            }
        )

    with_shingles = skew_join(tiles, shingle_sets, "text_id").select(
        "pivot", "low", "high", "component", "shingles"
    )
    return with_shingles.groupBy("pivot", "low", "high").applyInArrow(
        verify_tile, "a binary, b binary, n_shared long, n_union long"
    )

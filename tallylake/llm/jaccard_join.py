"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Links (similar pairs) are found with R-trees over count vectors and then verified (`count_tree`). A single tree
over the whole corpus would be searched by every set, so the sets are first partitioned into small blocks without
losing any link:

1. Identical sets are deduplicated, since exact duplicates link to the same documents.
2. A set with too many exclusive shingles cannot link to any other, and is pruned.
3. The shared shingles of the remaining sets are ordered globally, rarest first. Two similar sets must share a
   shingle in their prefixes (prefix filtering), so a set is assigned only to the blocks of its prefix.
   Boilerplate sorts last, so it never groups documents that share more than boilerplate with others.
4. A large block is split into tiles that are joined in parallel.
5. A hot group of near duplicates, which may be a third of the corpus, is joined with all other sets but skips
   its self-join when counts alone prove that it is a clique.

Document pairs are never materialized as rows. A tile returns each set's link count and a spanning forest.
Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import zero_if_null
from tallylake.llm.count_tree import SetList, meets_similarity_threshold
from tallylake.llm.frames import (
    MAX_BROADCAST_IDS,
    Batches,
    filter_by_ids,
    map_texts,
    deduplicate_by_id,
    apply_text_udf,
    sanitize_text,
)
from tallylake.llm.words import Words, distinct_per_segment
from tallylake.operators.graph import connected_components
from tallylake.operators.skew import HotKeys, skew_join
from tallylake.session import get_shuffle_task_count
from tallylake.sources.scratch import stage

# Approximate maximum number of shingles per tile, counting an overhead of `_SET_WEIGHT` for each set.
_TILE_WEIGHT = 500_000
_SET_WEIGHT = 250
_BLOCK_KEY = ["level", "first_holder"]
# A block is part of a set's nucleus (its dominant blocks) if it covers at least this fraction of the set.
_NUCLEUS_SHARE = 0.1


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    min_tile_sets: int = 64,
    hot_sets: int = 1_000,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`), returning `n_shingles`, `component_id` and `n_links` per `doc_id`.

    Text is split on ASCII whitespace, with A-Z lower-cased. A document's set is its distinct n-grams of
    `shingle_words` words, or a single shingle if it has fewer words. Two documents link if their intersection is
    at least `min_percent` of their union. `component_id` is the smallest ID in the connected component, and
    `n_links` is the number of other documents linked directly, including exact duplicates.

    Texts are never truncated. A null or blank text has no shingles and no links. Rows with a null ID are dropped,
    and rows that share an ID are deduplicated, keeping the maximum text. Other columns are not read. Empty input
    gives empty output. `min_tile_sets` limits how finely blocks are split, and `hot_sets` is the number of
    distinct sets at which a group is treated as hot. Neither affects the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    profiles = stage(_compute_shingle_profiles(texts, shingle_words), "profiles")
    distinct = profiles.filter(F.col("n_shingles") > 0).groupBy("digest", "n_shingles")
    distinct = stage(
        distinct.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "distinct",
    )

    exclusive_counts = _count_exclusive_shingles(
        texts, shingle_words, share=1.5 * (100 - min_percent) / 100
    )
    candidates = distinct.join(exclusive_counts, "doc_id", "left").fillna(
        {"private": 0}
    )
    candidates = candidates.filter(
        100 * (F.col("n_shingles") - F.col("private"))
        >= min_percent * F.col("n_shingles")
    )
    sets = stage(
        _build_shingle_arrays(
            filter_by_ids(texts, candidates, "left_semi"), shingle_words
        ),
        "sets",
    )
    entries = _with_cliques(
        _select_prefix_blocks(sets, distinct.drop("digest"), min_percent), hot_sets
    )
    forest = _join_tiles(
        _replicate_to_tile_pairs(entries, sets, min_tile_sets), min_percent
    )
    clique_edges = (
        entries.filter(F.col("rank") == 1)
        .select("doc_id", "clique", "clique_links")
        .dropna()
    )
    forest = stage(forest.union(clique_edges), "forest")

    linked = (
        forest.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(_label_components(forest), "doc_id")
    )
    clusters = distinct.join(linked, "doc_id", "left").select(
        "digest",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return skew_join(profiles, clusters, ["digest"], ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each cluster found by `cluster_near_duplicates`."""
    documents = deduplicate_by_id(documents)
    clusters = cluster_near_duplicates(documents, shingle_words, min_percent)
    return filter_by_ids(
        documents,
        clusters.filter(F.col("doc_id") != F.col("component_id")),
        "left_anti",
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_segment(*Words.split(texts).shingles(shingle_words))


def _compute_shingle_profiles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def profile_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingle_sets(batch, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(digests, pa.binary())], ["n_shingles", "digest"]
        )

    return texts.select(
        "doc_id",
        F.inline(
            F.array(apply_text_udf(profile_batch, "n_shingles long, digest binary"))
        ),
    )


def _build_shingle_arrays(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingle_sets(batch, shingle_words)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    return texts.select(
        "doc_id", apply_text_udf(shingle_batch, "array<long>").alias("shingles")
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, share: float
) -> DataFrame:
    """Compute a lower bound on the number of each document's shingles that occur in no other document.

    The count is exact, across all documents, for a fraction `share` of the hash range. A fraction slightly above
    what a similar set may lack is enough to prune most documents. The rest are counted in full later.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
            sampled_indices = np.flatnonzero(shingles <= max_hash)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(),
                np.diff(sampled_indices.searchsorted(offsets)),
            )
            yield pa.record_batch(
                {"shingle": shingles[sampled_indices].view(np.int64), "doc_id": doc_ids}
            )

    postings = map_texts(texts, emit_postings, "shingle long, doc_id long")
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    return (
        doc_frequencies.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _select_prefix_blocks(
    sets: DataFrame, sizes: DataFrame, min_percent: int
) -> DataFrame:
    """Return the blocks in each set's prefix, with their `rank` within that set.

    A block groups all shingles with the same minimum `doc_id` and a similar document frequency, so near duplicates
    share one or two blocks instead of one per shingle. Blocks are ordered rarest first, then widest first. The
    overlap of two sets is at most the number of shingles each has from the block of their first shared one onward.
    """
    block_counts = stage(
        _find_shared_shingles(sets).groupBy("doc_id", *_BLOCK_KEY).count(), "holdings"
    )
    widths = block_counts.filter(F.col("doc_id") == F.col("first_holder")).select(
        *_BLOCK_KEY, F.col("count").alias("width")
    )

    rank_window = Window.partitionBy("doc_id").orderBy(
        "level", F.desc("width"), "first_holder"
    )
    preceding_count = F.sum("count").over(rank_window) - F.col("count")
    remaining_count = (
        F.sum("count").over(Window.partitionBy("doc_id")) - preceding_count
    )
    entries = skew_join(block_counts, widths, _BLOCK_KEY, ["doc_id"]).join(
        sizes, "doc_id"
    )
    entries = entries.withColumn("block", F.xxhash64(*_BLOCK_KEY)).withColumns(
        {
            "onward": remaining_count,
            "rank": F.row_number().over(rank_window),
            "nucleus": _nucleus_hash(min_percent),
        }
    )
    prefix = entries.filter(100 * F.col("onward") >= min_percent * F.col("n_shingles"))
    return stage(
        prefix.select("doc_id", "n_shingles", "copies", "rank", "block", "nucleus"),
        "entries",
    )


def _nucleus_hash(min_percent: int) -> Column:
    """Hash a set's dominant blocks, or return null unless the set is very close to their union.

    Two sets that contain a and b of the same w shingles share at least a + b - w. The similarity test is linear in
    overlap and sizes, so if each set passes against one with the same counts, the two pass against each other.
    """
    doc_window = Window.partitionBy("doc_id")
    in_nucleus = F.col("count") >= _NUCLEUS_SHARE * F.col("n_shingles")
    min_overlap = F.sum(F.when(in_nucleus, 2 * F.col("count") - F.col("width"))).over(
        doc_window
    )
    is_similar = meets_similarity_threshold(
        min_overlap, F.col("n_shingles"), F.col("n_shingles"), min_percent
    )
    return F.when(
        is_similar, F.bit_xor(F.when(in_nucleus, F.col("block"))).over(doc_window)
    )


def _with_cliques(entries: DataFrame, hot_sets: int) -> DataFrame:
    """Add `clique` (the smallest ID) and `clique_links` (links within it) to sets that share a hot nucleus."""
    groups = entries.filter(
        (F.col("rank") == 1) & F.col("nucleus").isNotNull()
    ).groupBy("nucleus")
    groups = groups.agg(
        F.count("*").alias("sets"),
        F.min("doc_id").alias("clique"),
        F.sum("copies").alias("documents"),
    )
    cliques = stage(groups.filter(F.col("sets") >= hot_sets).drop("sets"), "cliques")
    joined = skew_join(
        entries, cliques, ["nucleus"], ["doc_id"], "left", table_rows=cliques.count()
    )
    return joined.withColumn("clique_links", F.col("documents") - F.col("copies")).drop(
        "nucleus", "documents"
    )


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return one row per set and shingle, with its block key, for shingles that occur in multiple sets.

    A window computes the block keys in one shuffle. Hot shingles, too frequent for one task, are aggregated and
    joined back instead.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    hot_keys = HotKeys.measure(postings, ["shingle"])
    aggregates = {"holders": F.count("*"), "first_holder": F.min("doc_id")}
    cold = postings.filter(~hot_keys.covers(["shingle"]))
    hot = postings.filter(hot_keys.covers(["shingle"]))
    cold = cold.withColumns(
        {
            name: agg.over(Window.partitionBy("shingle"))
            for name, agg in aggregates.items()
        }
    )
    hot_stats = hot.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    with_stats = cold.unionByName(
        hot_keys.join(hot, hot_stats, ["shingle"], ["doc_id"], "inner")
    )
    return with_stats.filter(F.col("holders") > 1).withColumn(
        "level", F.ceil(F.log2("holders"))
    )


def _compute_tile_counts(entries: DataFrame, min_tile_sets: int) -> DataFrame:
    """Compute the number of `tiles` for each block that has pairs to compare.

    A block is split if it is too large for a task's memory, or if it has more than one task's share of all pairs.
    Its `main_clique` occupies the tiles after the first `loose_tiles`.
    """
    members = F.col("members")
    weight = F.col("weight")
    clique_stats = entries.groupBy("block", "clique").agg(
        F.count("*").alias("members"),
        F.sum(F.col("n_shingles") + _SET_WEIGHT).cast("double").alias("weight"),
    )
    main_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct(members, weight, "clique"))
    ).alias("main")
    blocks = clique_stats.groupBy("block").agg(
        F.sum(members).alias("members"), F.sum(weight).alias("weight"), main_clique
    )
    cost = (members - zero_if_null("main.members")) * weight
    blocks = blocks.filter((members > 1) & (cost > 0))
    (total_cost,) = blocks.agg(F.sum(cost)).first()
    tiles_for_balance = 2 * F.sqrt(
        get_shuffle_task_count(entries.sparkSession) * cost / (total_cost or 1.0)
    )
    tiles_for_memory = F.least(weight / _TILE_WEIGHT, members / 2)
    target_tiles = F.greatest(
        tiles_for_memory, F.least(tiles_for_balance, members / min_tile_sets)
    )
    clique_fraction = zero_if_null("main.weight") / weight
    loose_tiles = F.ceil(target_tiles * (1 - clique_fraction))
    tiles = loose_tiles + F.ceil(target_tiles * clique_fraction)
    return blocks.select("block", "main.clique", loose_tiles, tiles).toDF(
        "block", "main_clique", "loose_tiles", "tiles"
    )


def _replicate_to_tile_pairs(
    entries: DataFrame, sets: DataFrame, min_tile_sets: int
) -> DataFrame:
    """Replicate each set to every tile pair (`cell`) that includes its tile, except pairs within the main clique."""
    entries = skew_join(
        entries, _compute_tile_counts(entries, min_tile_sets), ["block"], ["doc_id"]
    )
    loose_tiles = F.col("loose_tiles")
    tiles = F.col("tiles")
    doc_hash = F.xxhash64("doc_id")
    in_main_clique = F.col("clique") == F.col("main_clique")
    tile = (
        F.when(in_main_clique, loose_tiles + F.pmod(doc_hash, tiles - loose_tiles))
        .otherwise(F.pmod(doc_hash, loose_tiles))
        .alias("tile")
    )
    n_partners = F.when(in_main_clique, loose_tiles).otherwise(tiles).alias("partners")
    # Pairs within a clique are already counted, so treat the clique as their first block.
    clique_block = F.array_compact(
        F.array(F.when(F.col("clique").isNotNull(), F.xxhash64("clique")))
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_blocks = F.concat(
        clique_block, F.collect_list("block").over(preceding_window)
    ).alias("earlier_blocks")
    entries = stage(
        entries.select(
            "doc_id", "copies", "block", "tiles", tile, n_partners, earlier_blocks
        ),
        "entries",
    )

    (n_values,) = entries.agg(
        F.sum(len(entries.columns) + F.size("earlier_blocks"))
    ).first()
    joined = sets.join(
        F.broadcast(entries) if (n_values or 0) <= MAX_BROADCAST_IDS else entries,
        "doc_id",
    )
    replicated = joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    cell = F.least("tile", "other") * tiles + F.greatest("tile", "other")
    return replicated.withColumn("cell", cell).drop("tiles", "partners")


def _join_tiles(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Run the similarity join in each cell, returning each linked set's link count and spanning tree `root`."""

    def join_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        tile, other_tile, ids, copies = (
            cell[name].to_numpy() for name in ("tile", "other", "doc_id", "copies")
        )
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        if (tile >= other_tile).any():
            sets = _to_set_list(cell["shingles"])
            earlier_blocks = _to_set_list(cell["earlier_blocks"])
            for left, right in sets.links(
                np.flatnonzero(tile <= other_tile),
                np.flatnonzero(tile >= other_tile),
                min_percent,
            ):
                # Count a pair that shares several blocks only in the first of them.
                is_new = earlier_blocks.overlaps(left, right) == 0
                left, right = left[is_new], right[is_new]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = _union_pairs(roots, left, right)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.table(
            {"doc_id": ids, "root": min_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return tiles.groupBy("block", "cell").applyInArrow(
        join_cell, "doc_id long, root long, links long"
    )


def _to_set_list(column: pa.ChunkedArray) -> SetList:
    lists = column.combine_chunks()
    return SetList(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with a vectorized union-find. `roots` is fully path-compressed on both input and output."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_components(forest: DataFrame) -> DataFrame:
    members = stage(
        connected_components(forest.select("doc_id", "root").toDF("src", "dst")),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return skew_join(members, component_ids, ["component"], ["node"]).select(
        F.col("node").alias("doc_id"), "component_id"
    )

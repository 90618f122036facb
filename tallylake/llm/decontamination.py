"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

Each sliding window with the same word count as some item gets a SimHash fingerprint of its words.
A multi-index retrieves all items of that size within a Hamming radius, and these candidates are verified by
the weighted Jaccard similarity of their shingles. Case and punctuation are ignored throughout.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.frames import (
    Batches,
    filter_by_ids,
    map_texts,
    apply_text_udf,
    sanitize_text,
)
from tallylake.llm.simhash import HammingIndex, fingerprint, window_fingerprints
from tallylake.llm.words import Words, distinct_per_segment, ngram_hashes
from tallylake.operators.skew import skew_join
from tallylake.session import get_shuffle_task_count
from tallylake.sources.scratch import stage

# Number of windows fingerprinted at a time, chosen so that their counters fit in the CPU cache.
_CHUNK_SIZE = 15_000
_COPIES_PER_BATCH = 10_000
_MATCH_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "item_id", "start", "end"], pa.int64())
    | {"similarity": pa.float64()},
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and the size of the benchmark block that each task loads.

    Attributes:
        radius: Maximum Hamming distance between the 64-bit fingerprints of a window and an item. An exact copy
            has distance 0, and changing one word in fifty flips four bits on average.
        shingle_words: Number of words per shingle. Shorter items, such as bare answers, have no shingles
            and never match, since they occur in clean text by chance.
        min_similarity: Minimum weighted Jaccard similarity between a window and an item.
        block_words: A benchmark with more words is searched in blocks of about this size, one scan each.
    """

    radius: int = 9
    shingle_words: int = 5
    min_similarity: float = 0.8
    block_words: int = 250_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and benchmark item (`item_id`, `text`) found in it.

    Each row has both IDs, plus the `start`, `end` (zero-based code point offsets) and `similarity` of the best
    window; ties go to the earliest. A document slightly shorter than an item is compared in full.
    A shingle shared by n items has weight 1/n, which downweights common prompts; all others have weight 1.

    Texts are searched in full and never shuffled. Null and empty texts match nothing, and an empty table on either
    side gives no rows. Duplicate rows and null IDs match like any others. Other columns are not read.
    """
    items = _build_weighted_items(benchmark, config.shingle_words)
    (total_words,) = items.agg(F.sum(F.size("words"))).first()
    num_blocks = max(math.ceil((total_words or 0) / config.block_words), 1)
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    block_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(num_blocks))
    matches = [
        _search_block(texts, items.filter(block_id == block).toArrow(), config)
        for block in range(num_blocks)
    ]
    return reduce(DataFrame.union, matches)


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matching `item_ids` and highest `similarity` (0 if none).

    Rows with the same ID, including null, all report the union of their matches. They are aggregated before the
    join and expanded after it, which avoids task skew even if a third of all rows share one ID.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leaks_by_doc = find_leaks(documents, benchmark, config).groupBy(
        F.col("doc_id").alias("leaky_id")
    )
    summary = leaks_by_doc.agg(item_ids, F.max("similarity").alias("similarity"))
    id_counts = (
        documents.select("doc_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    )
    report = id_counts.join(
        summary, F.col("doc_id").eqNullSafe(F.col("leaky_id")), "left"
    ).select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        "copies",
    )
    return _explode_copies(report)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows whose `doc_id` is contaminated or null, preserving all columns."""
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    return filter_by_ids(
        docs_with_id, find_leaks(docs_with_id, benchmark, config), "left_anti"
    )


def _explode_copies(report: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Large counts are split into batches and distributed across tasks."""
    batches = report.withColumn(
        "copies", F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BATCH)))
    )
    copy_indices = F.sequence(F.lit(1), F.least("copies", F.lit(_COPIES_PER_BATCH)))
    repartitioned = batches.repartition(
        get_shuffle_task_count(report.sparkSession), "doc_id", "copies"
    )
    return repartitioned.withColumn("copies", F.explode(copy_indices)).drop("copies")


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item's `item_id`, hashed `words` and shingle `weights`."""

    def hash_words_and_shingles(texts: pa.Array) -> pa.Array:
        words = Words.normalised(texts)
        shingles, shingle_offsets = distinct_per_segment(*words.shingles(shingle_words))
        hash_lists = [(words.bounds, words.hashes()), (shingle_offsets, shingles)]
        columns = [
            pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            for offsets, hashes in hash_lists
        ]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    hashed = apply_text_udf(
        hash_words_and_shingles, "words array<long>, shingles array<long>"
    ).alias("hashed")
    items = (
        benchmark.select(F.col("item_id").cast("long"), hashed)
        .select("item_id", "hashed.*")
        .distinct()
    )
    items = stage(items.withColumn("key", F.xxhash64("item_id", "words")), "items")
    items = items.filter(F.size("words") >= shingle_words)
    item_shingles = items.select("key", F.explode("shingles").alias("shingle"))
    weighted = skew_join(
        item_shingles, item_shingles.groupBy("shingle").count(), ["shingle"], ["key"]
    )
    weights = F.map_from_entries(
        F.collect_list(F.struct("shingle", 1 / F.col("count")))
    ).alias("weights")
    return stage(
        items.join(weighted.groupBy("key").agg(weights), "key").select(
            "item_id", "words", "weights"
        ),
        "items",
    )


def _search_block(
    texts: DataFrame, items: pa.Table, config: LeakSearchConfig
) -> DataFrame:
    def scan(batches: Batches) -> Batches:
        index = _ItemIndex(items, config)
        for batch in batches:
            matches = index.matches(
                batch["doc_id"].to_pylist(), Words.normalised(batch["text"])
            )
            yield pa.RecordBatch.from_struct_array(pa.array(matches, _MATCH_TYPE))

    return stage(
        map_texts(
            texts,
            scan,
            "doc_id long, item_id long, start long, end long, similarity double",
        ),
        "leaks",
    )


class _ItemIndex:
    """One benchmark block, with a Hamming index for each item size."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._items = items
        self._search = config
        self._rows_of_size = defaultdict(list)
        fingerprints = np.zeros(len(items), np.uint64)
        for item_idx, words in enumerate(items["words"]):
            self._rows_of_size[len(words)].append(item_idx)
            fingerprints[item_idx] = fingerprint(words.values.to_numpy())
        rows_by_size = sorted(self._rows_of_size.items())
        self._indexes = {
            size: HammingIndex(fingerprints[rows], config.radius)
            for size, rows in rows_by_size
        }

    def matches(self, doc_ids: list, words: Words) -> list[tuple]:
        """Return the best window for each (document, item) pair that meets the similarity threshold."""
        hashes = words.hashes()
        windows_by_item = defaultdict(list)
        for item_idx, start, size in sorted(
            {*self._near_windows(hashes), *self._near_short_texts(hashes, words)}
        ):
            doc_idx = words.text_of(start)
            if start + size <= words.bounds[doc_idx + 1]:
                windows_by_item[item_idx].append((doc_idx, start, start + size))

        best = {}
        for item_idx, candidates in windows_by_item.items():
            weights = dict(self._items["weights"][item_idx].as_py())
            for doc_idx, start, end in candidates:
                similarity = self._similarity(hashes[start:end], weights)
                if (
                    similarity >= self._search.min_similarity
                    and similarity > best.get((doc_idx, item_idx), (0,))[0]
                ):
                    best[doc_idx, item_idx] = (
                        similarity,
                        words.starts[start],
                        words.ends[end - 1],
                    )
        spans = words.characters_before(
            np.array([span for _, *span in best.values()], np.int64)
        )
        return [
            (
                doc_ids[doc_idx],
                self._items["item_id"][item_idx].as_py(),
                *span,
                similarity,
            )
            for ((doc_idx, item_idx), (similarity, *_)), span in zip(
                best.items(), spans.tolist()
            )
        ]

    def _near_windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, start word, size) for each candidate window. Windows may cross document boundaries."""
        overlap = max(self._indexes, default=1) - 1
        hits_by_size = defaultdict(list)
        for offset in range(0, len(hashes), _CHUNK_SIZE):
            chunk = hashes[offset : offset + _CHUNK_SIZE + overlap]
            for size, fingerprints in window_fingerprints(chunk, list(self._indexes)):
                windows = self._indexes[size].shares_a_block(fingerprints[:_CHUNK_SIZE])
                hits_by_size[size].append((offset + windows, fingerprints[windows]))
        for size, hits in hits_by_size.items():
            starts, fingerprints = map(np.concatenate, zip(*hits))
            for hit_idx, match_idx in self._indexes[size].search(fingerprints):
                yield self._rows_of_size[size][match_idx], int(starts[hit_idx]), size

    def _near_short_texts(
        self, hashes: np.ndarray, words: Words
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, start word, size) for whole-document candidates that are shorter than the item."""
        short_docs = np.flatnonzero(words.counts < max(self._indexes, default=0))
        starts = words.bounds[short_docs]
        counts = words.counts[short_docs]
        fingerprints = np.array(
            [
                fingerprint(hashes[start : start + n])
                for start, n in zip(starts, counts)
            ],
            np.uint64,
        )
        for size, index in self._indexes.items():
            for doc_idx, match_idx in index.search(fingerprints):
                if self._search.shingle_words <= counts[doc_idx] < size:
                    yield self._rows_of_size[size][match_idx], int(
                        starts[doc_idx]
                    ), int(counts[doc_idx])

    def _similarity(self, window: np.ndarray, weights: dict[int, float]) -> float:
        shingles = set(
            ngram_hashes(window, self._search.shingle_words).view(np.int64).tolist()
        )
        shared_weights = [
            weights[shingle] for shingle in shingles if shingle in weights
        ]
        return math.fsum(shared_weights) / (
            math.fsum(weights.values()) + (len(shingles) - len(shared_weights))
        )

"""Pack documents into training sequences, splitting only those that exceed the sequence length (Ding et al., 2024).

A single packing plan is built from the corpus-wide histogram of piece lengths, so no capacity is wasted at
partition boundaries. Pieces of each length are then ranked and assigned to the plan's positions in rank order.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.bin_completion import PackingPlan, bin_completion
from tallylake.llm.frames import Batches, map_texts, deduplicate_by_id, sanitize_text
from tallylake.llm.tokens import BatchEncoder
from tallylake.llm.words import counts_to_offsets, concat_ranges
from tallylake.session import get_shuffle_task_count
from tallylake.sources.inputs import from_records
from tallylake.sources.scratch import stage

PIECE_KEY = ["doc_id", "piece"]
_SALTED_LENGTH_KEY = ["length", "lane"]
_SALT_BUCKETS_PER_TASK = 8
# Number of batches (about 1 MB each) to encode together. At this size, most of their words are duplicates.
_BATCHES_AT_ONCE = 24
_PLACEMENT_SCHEMA = "place_length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document (`doc_id`, `text`), append `eos_token_id`, and split it if it exceeds `max_tokens`.

    Only a document's first piece can be shorter than `max_tokens`. Output columns are `doc_id`, `piece` (0-based),
    `start` (token offset in the document), `length`, and `token_ids` (little-endian unsigned 32-bit integers).
    `tokenizer_path` points to a `tokenizers` JSON vocabulary and only needs to exist on the calling machine.

    Null or empty text yields only the EOS token. Rows with a null ID are dropped, and duplicate IDs are
    deduplicated by keeping the maximum text. Other columns are not read. Empty input yields empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        while batch_group := list(islice(batches, _BATCHES_AT_ONCE)):
            encoder = encoder or BatchEncoder(tokenizer_json)
            for batch, token_ids in zip(
                batch_group, encoder.encode([batch["text"] for batch in batch_group])
            ):
                yield _build_piece_batch(
                    batch["doc_id"], token_ids, max_tokens, eos_token_id
                )

    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    return map_texts(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` within that sequence. Sequences have no gaps.

    (`doc_id`, `piece`) must be a unique key, and `length` must be between 1 and `max_tokens`. Pieces of equal
    length are ordered deterministically from their key, so task retries produce the same placement.
    Other columns pass through one shuffle, unless overwritten by an output column of the same name. The lengths
    are scanned twice before that, so stage or persist the input.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, max_tokens), length).otherwise(0))
        .count()
        .collect()
    )
    # These tables are bounded by `max_tokens`, the search steps and the task count, regardless of the piece count.
    placements = from_records(
        spark,
        list(_iter_placements(bin_completion(histogram, max_tokens))),
        _PLACEMENT_SCHEMA,
    )
    rows_per_bucket = (
        sum(histogram.values())
        // (_SALT_BUCKETS_PER_TASK * get_shuffle_task_count(spark))
        + 1
    )
    bucket_counts = [
        {"length": size, "lanes": count // rows_per_bucket + 1}
        for size, count in histogram.items()
    ]
    bucket_counts = from_records(spark, bucket_counts, "length long, lanes long")

    # Salt frequent lengths, especially `max_tokens`, to avoid skew. Ranks continue from one bucket to the next.
    salted = pieces.select(F.struct("*").alias("row"), *PIECE_KEY, "length").join(
        F.broadcast(bucket_counts), "length"
    )
    salted = salted.withColumn("lane", F.pmod(F.xxhash64(*PIECE_KEY), F.col("lanes")))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy(*_SALTED_LENGTH_KEY)
        .count()
        .select(*_SALTED_LENGTH_KEY, rank_offset.alias("before"))
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy(*_SALTED_LENGTH_KEY).orderBy(*PIECE_KEY)
    )
    ranked = salted.join(
        F.broadcast(stage(bucket_offsets, "lanes")), _SALTED_LENGTH_KEY
    ).withColumn("rank", rank)

    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (length == F.col("place_length"))
        & (relative_rank >= 0)
        & (relative_rank < F.col("pieces"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, "per_sequence"
    )
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * length
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(F.broadcast(placements), join_condition)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `length`, its `token_ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = (doc_lengths - 1) // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(lengths)),
        pa.py_buffer(flat_ids.astype("<u4", copy=False)),
    ]
    token_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def _iter_placements(plan: PackingPlan) -> Iterator[dict[str, int]]:
    """Yield the range of 1-based piece ranks assigned to each length in each packing pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield {
                "place_length": length,
                "first_rank": assigned_counts[length] + 1,
                "pieces": per_sequence * num_sequences,
                "per_sequence": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences

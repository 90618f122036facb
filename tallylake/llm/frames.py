"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.scratch import stage

# A million 8-byte IDs make a hash table of about 30 MB.
MAX_BROADCAST_IDS = 1_000_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is exploded from a single-element array. The optimizer does not inline expressions across a
    generator, so the struct is evaluated once per row, however many downstream filters and columns use its fields.
    """
    temp_name = unique_column_name(rows, "fields")
    exploded = rows.select("*", F.explode(F.array(struct)).alias(temp_name))
    return (
        exploded.drop(*exploded.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def filter_by_derived_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns that `transform` derives from `text`. Input columns are preserved even if names collide."""
    return (
        transform(documents.select(F.struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about `max_bytes` to bound memory use."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to a text column as a vectorized Arrow UDF of type `return_type`. `func` never receives nulls."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices(texts)])

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(compute_batch, return_type)(sanitize_text(column))


def map_texts(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    max_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over batches of whole rows with about `max_bytes` of `text` each. `text` must not be null."""

    def compute_sliced(batches: Batches) -> Batches:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], max_bytes)
        )

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(compute_sliced, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MB Arrow batch size unless configured, since a task holds several off-heap copies of a batch."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the documents whose `doc_id` is in `ids`.

    The IDs are counted first. Small sets are broadcast to avoid shuffling text; large sets use a shuffle join.
    """
    ids = stage(ids.select("doc_id"), "ids")
    join_ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return documents.join(join_ids, documents["doc_id"] == ids["doc_id"], how)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, for operators whose results use it as a unique key.

    Rows with a null ID are dropped. Among duplicates, the row with the greatest `text` is kept. Ties go to the
    greatest row when cast to a string, so the result is deterministic across task retries.
    Only duplicate rows are shuffled, so a table without duplicates costs just a scan of its IDs.
    """
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return docs_with_id
    max_row = F.max_by(F.struct("*"), F.struct("text", F.struct("*").cast("string")))
    deduped = (
        filter_by_ids(docs_with_id, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return filter_by_ids(docs_with_id, duplicate_ids, "left_anti").union(
        deduped.toDF("doc_id", "row").select("row.*")
    )


def sample_by_hash(rows: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest values of `hash_col`, a 64-bit hash.

    A plain top-k would send `max_rows` rows from every task to a single task. To avoid that, the rows are counted
    first and prefiltered by a hash threshold that keeps only those likely to be in the top k.
    """
    fraction = (max_rows + 6 * max_rows**0.5 + 20) / max(rows.count(), 1)
    max_hash = min(int((2 * fraction - 1) * 2**63), 2**63 - 1)
    return stage(
        rows.filter(hash_col <= max_hash).orderBy(hash_col).limit(max_rows), "sample"
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_rows` labelled documents, sampled by text hash.

    `labels` has `doc_id` and `label` columns. Duplicate texts count once. Labels other than 0 or 1 are ignored,
    and texts with conflicting labels are dropped.
    """
    if not 0 < max_rows <= MAX_BROADCAST_IDS:
        raise ValueError(
            f"A training sample holds between 1 and {MAX_BROADCAST_IDS} rows"
        )
    texts = deduplicate_by_id(documents.select("doc_id", sanitize_text()))
    doc_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    labelled = texts.select("doc_id", F.xxhash64("text").alias("digest")).join(
        doc_labels, "doc_id"
    )
    deduped = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
    )
    sampled = sample_by_hash(
        stage(deduped.filter(F.col("label").isin(0, 1)), "labels"),
        F.col("digest"),
        max_rows,
    )
    return texts.join(F.broadcast(sampled), "doc_id").select(
        "text", F.col("label").cast("int")
    )

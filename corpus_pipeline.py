"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--work-folder FOLDER]

Each stage consumes the previous stage's output. Outputs are checkpointed as Parquet, so losing an executor
only recomputes work within one stage. The input folder contains `documents`, `labels` and `benchmark`.
With a work folder, rerunning the same command resumes a failed job and skips completed stages.
"""

import argparse
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.decontamination import decontaminate
from tallylake.llm.frames import filter_by_derived_columns
from tallylake.llm.inputs import load
from tallylake.llm.jaccard_join import drop_near_duplicates
from tallylake.llm.packing import tokenize_into_pieces, pack_pieces
from tallylake.llm.progress import load_or_compute, fingerprint_files
from tallylake.llm.quality_classifier import score_quality
from tallylake.llm.quality_rules import apply_rules
from tallylake.llm.queries import QUALITY_THRESHOLD, quality_model, tokenizer_file
from tallylake.session import start_session
from tallylake.sources.filesystem import PARQUET_OPTIONS
from tallylake.sources.inputs import input_path
from tallylake.sources.scratch import new_scratch_folder, stage, tidy_scratch

INPUTS = ("documents", "labels", "benchmark")


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter to documents that pass every quality rule. Null or empty text is rejected as too short."""
    return filter_by_derived_columns(docs, apply_rules, F.col("kept"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter to documents whose quality score meets the threshold. Null text is scored as an empty string.

    The model is trained on the input folder, which still includes the negative examples the rules filtered out.
    """
    model = quality_model(spark, data_dir)
    return filter_by_derived_columns(
        docs, lambda df: score_quality(df, model), F.col("score") >= QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster.

    Rows with a null ID are dropped, and only one row is kept per ID. Blank texts never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have a null ID or contain a benchmark item. Null or empty text never matches."""
    return decontaminate(docs, load(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and packed position. Null or empty text is one EOS token."""
    chunks = tokenize_into_pieces(docs, tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    packed = pack_pieces(stage(chunks, "pieces"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`. Empty input produces an empty DataFrame."""
    *_, (_, packed) = run_stages(spark, data_dir, new_scratch_folder(spark, "pipeline"))
    return packed


def run_stages(
    spark: SparkSession, data_dir: str, work_folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and checkpointed output of each stage in order.

    Checkpoints in the work folder are reused if the input files are unchanged. Code and config changes do not
    invalidate them, so use a new work folder after changing either.
    """
    fingerprint = fingerprint_files(
        spark, [input_path(data_dir, name) for name in INPUTS]
    )
    docs = load(spark, data_dir, "documents")
    for name, stage_fn in STAGES:
        docs = load_or_compute(
            spark,
            f"{work_folder}/{fingerprint}/{name}",
            partial(stage_fn, spark, docs, data_dir),
        )
        yield name, docs


def main() -> None:
    """Run the pipeline, print each stage's output row count, and write the result to a new folder."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--work-folder",
        help="a shared folder that keeps each stage's result for a restart",
    )
    args = parser.parse_args()
    spark = start_session("corpus-pipeline")
    with tidy_scratch(spark):
        work_folder = args.work_folder or new_scratch_folder(spark, "pipeline")
        for name, df in run_stages(spark, args.input_folder, work_folder):
            print(f"{name}: {df.count():,} rows", flush=True)
        df.write.options(**PARQUET_OPTIONS).parquet(args.output_folder)


if __name__ == "__main__":
    main()

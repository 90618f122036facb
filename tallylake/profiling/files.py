"""Profile landed files before ingestion."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import zero_if_null
from tallylake.ingest.transactions import ParsedFiles, parse_files
from tallylake.operators.reshape import any_of
from tallylake.operators.skew import skew_join
from tallylake.profiling.profiles import all_profiles, typed_columns, typed_source
from tallylake.session import run_concurrently
from tallylake.settings import Settings
from tallylake.sources.landing import Landing
from tallylake.sources.scratch import stage


def profile_files(landing: Landing, output_dir: str, settings: Settings) -> DataFrame:
    """Parse files using their declared numeric types and return one row of statistics per file.

    A whole file is rejected if it is malformed or has a value that cannot be parsed as its type; its statistics
    are then null. Each profile is computed over all accepted files and written to a new directory under `output_dir`.
    """
    parsed = parse_files(landing, settings)
    file_stats_df = stage(_compute_file_stats(parsed), "files")
    accepted_df = file_stats_df.filter("accepted").select("path")
    rows_df = skew_join(
        parsed.rows,
        accepted_df,
        ["path"],
        ["source_row"],
        "left_semi",
        table_rows=landing.listed,
    )
    source_df = stage(typed_source(rows_df), "source")

    def write_profile(name: str) -> None:
        all_profiles(settings)[name](source_df).write.parquet(f"{output_dir}/{name}")

    run_concurrently(
        source_df.sparkSession,
        [partial(write_profile, name) for name in all_profiles(settings)],
    )
    return file_stats_df.drop("path")


def _compute_file_stats(parsed: ParsedFiles) -> DataFrame:
    typed_struct = F.struct(
        *(value.alias(name) for name, value in typed_columns().items())
    )
    has_parse_error = any_of(
        (F.col(name) != "") & F.isnull(f"typed.{name}") for name in typed_columns()
    )
    stats_df = (
        parsed.rows.withColumn("typed", typed_struct)
        .groupBy("path")
        .agg(
            F.count_if(has_parse_error).alias("unreadable_rows"),
            F.min("typed.step").alias("first_step"),
            F.max("typed.step").alias("last_step"),
            F.sum("typed.amount").alias("total_amount"),
            F.count_if(F.isnull("typed.amount")).alias("null_amounts"),
            F.count_if(F.col("typed.isfraud") == 1).alias("fraud_rows"),
        )
    )
    is_accepted = F.col("defect").isNull() & (zero_if_null("unreadable_rows") == 0)
    metrics = {
        "row_count": F.col("total_rows"),
        "first_step": F.col("first_step"),
        "last_step": F.col("last_step"),
        "total_amount": F.col("total_amount"),
        "null_amounts": zero_if_null("null_amounts"),
        "fraud_rows": zero_if_null("fraud_rows"),
    }
    metric_columns = [
        F.when(is_accepted, value).alias(name) for name, value in metrics.items()
    ]
    return parsed.files.join(stats_df, "path", "left").select(
        "path", "file_name", is_accepted.alias("accepted"), *metric_columns
    )

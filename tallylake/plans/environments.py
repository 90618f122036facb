"""Set up and query multiple environments, each with its own landing directory and lake."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.reshape import union_all
from tallylake.plans.daily import DailyInputs
from tallylake.session import run_concurrently
from tallylake.sources.inputs import input_path, load
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.landing import Landing
from tallylake.sources.scratch import new_scratch_folder


def set_up_environments(
    spark: SparkSession, data_dir: str, rates_end: date
) -> dict[Lake, DailyInputs]:
    """Create a new lake and its daily run inputs for each environment that has files in `data_dir`."""
    files_df = load(spark, data_dir, "landing_files")

    def set_up_environment(env: str) -> tuple[Lake, DailyInputs]:
        landing = Landing.unpack(
            files_df.filter(F.col("env") == env), new_scratch_folder(spark, "landing")
        )
        responses_path = input_path(data_dir, "rate_responses")
        txn_types_path = input_path(data_dir, "txn_types")
        return Lake.scratch(spark, env), DailyInputs(
            landing, responses_path, txn_types_path, rates_end
        )

    env_names = [row.env for row in files_df.select("env").distinct().collect()]
    return dict(
        run_concurrently(spark, [partial(set_up_environment, env) for env in env_names])
    )


def read_across_environments(
    spark: SparkSession, lakes: Iterable[Lake], table: TableSpec
) -> DataFrame:
    """Union a table across lakes, adding an `env` column that identifies each row's environment."""
    lakes = list(lakes) or [Lake.scratch(spark)]
    return union_all(
        lake[table].read().withColumn("env", F.lit(lake.env)) for lake in lakes
    )

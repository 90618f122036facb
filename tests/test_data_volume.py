"""Tests for large jobs' shuffle and write volume, and that their optimizations lose no data. All rows are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylake.ingest.rates import BRONZE_RATES
from tallylake.ingest.transactions import BRONZE
from tallylake.operators import key_filter, layout, skew
from tallylake.plans import build, refresh
from tallylake.quality.suites import gold_checks
from tallylake.settings import DEVELOPMENT
from tallylake.sources.filesystem import Location
from tallylake.sources.inputs import MONEY_COLUMNS, from_records
from tallylake.sources.lake import TableSpec
from tallylake.sources.scratch import stage
from tallylake.warehouse import gold, silver, tables
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    mask_customer_id,
    make_raw_rates_df,
    make_raw_df,
    values,
)

ROWS = 60_000
DAY = date(2025, 1, 1)


@pytest.fixture
def shuffled_per_row(spark, as_on_a_cluster):
    """Return a function that runs a job and returns the shuffle bytes written divided by `ROWS`."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        try:
            return {
                file: file.stat().st_size
                for local_dir in local_dirs
                for file in Path(local_dir).glob("*/shuffle_*.data")
            }
        except FileNotFoundError:
            return get_shuffle_file_sizes()

    def measure_bytes_per_row(job):
        sizes_before = get_shuffle_file_sizes()
        job()
        return (
            sum(
                size
                for file, size in get_shuffle_file_sizes().items()
                if file not in sizes_before
            )
            / ROWS
        )

    return measure_bytes_per_row


def make_large_raw_df(spark):
    """Build two days of payments, each with a unique sender. One in a thousand is labeled as fraud."""
    column_overrides = {
        "source_row": F.col("id"),
        "step": F.when(F.col("id") < ROWS // 2, "1").otherwise("25"),
        "nameorig": F.concat(F.lit("C"), "id"),
        "namedest": F.concat(
            F.when(F.col("id") % 2 == 0, "C").otherwise("M"), F.col("id") % 5000
        ),
        "isfraud": F.when(F.col("id") % 1000 == 0, "1").otherwise("0"),
    }
    template_df = F.broadcast(make_raw_df(spark, {}))
    return (
        spark.range(ROWS, numPartitions=2)
        .crossJoin(template_df)
        .withColumns(column_overrides)
        .drop("id")
    )


def raw_rates(spark):
    return make_raw_rates_df(
        spark, dict.fromkeys(["2025-01-01", "2025-01-02"], '{"USD": 2}')
    )


def test_refresh_does_not_shuffle_full_rows_even_on_batch_replay(
    spark, lake, shuffled_per_row
):
    def run_refresh():
        refresh.refresh_days(
            make_large_raw_df(spark),
            silver.fx_rates(raw_rates(spark), DEVELOPMENT),
            lake,
            DEVELOPMENT,
            1,
        )

    assert shuffled_per_row(run_refresh) < 40
    assert shuffled_per_row(run_refresh) < 180
    assert (
        lake[tables.FACT].read().count()
        == lake[tables.CUSTOMER_MAP].read().count()
        == ROWS
    )


def test_customer_masked_with_different_salt_gets_new_mapping(spark):
    records = [
        {"customer_key": "other", "customer_id": "C1"},
        {"customer_key": mask_customer_id("C2"), "customer_id": "C2"},
        {},
    ]
    customer_map_df = from_records(spark, records, tables.CUSTOMER_MAP.columns)
    raw_df = make_raw_df(
        spark, *({"nameorig": sender} for sender in ("C1", "C2", None))
    )
    assert_same_rows(
        refresh._find_new_customers(raw_df, customer_map_df, DEVELOPMENT),
        [(mask_customer_id("C1"), "C1")],
    )


def test_upsert_detects_microsecond_change_and_duplicate_row(spark, lake):
    spec = TableSpec(
        "test.times", "id int, day date, seen timestamp", partition_by=("day",)
    )
    later_ts = at("2025-01-01") + timedelta(microseconds=1)
    for timestamps in ([at("2025-01-01")], [later_ts], [later_ts, later_ts]):
        lake[spec].upsert(
            from_records(
                spark, [{"day": DAY, "seen": ts} for ts in timestamps], spec.columns
            ),
            ["id"],
        )
        assert values(lake[spec].read(), "seen") == timestamps


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_key_filter_has_no_false_negatives_at_any_fill_ratio(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "_MAX_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 0) as id")
    split_dfs = key_filter.split_by_keys(df, df.filter("id is null or id < 30"), ["id"])
    candidate_ids, unmatched_ids = (values(split_df, "id") for split_df in split_dfs)
    assert set(candidate_ids) >= {None, *range(1, 30)}
    assert (
        unmatched_ids
        and len(candidate_ids + unmatched_ids)
        == len({*candidate_ids, *unmatched_ids})
        == 1000
    )


def test_repartition_for_write_splits_large_partitions_and_avoids_small_files(
    spark, monkeypatch
):
    def count_output_files(df):
        repartitioned_df = layout.repartition_for_write(
            stage(df, "rows"), ["day"], ["id"]
        )
        assert sorted(values(repartitioned_df, "id")) == list(range(ROWS))
        return repartitioned_df.select("day", F.spark_partition_id()).distinct().count()

    monkeypatch.setattr(layout, "_MAX_TASK_ROWS", ROWS // 3)
    assert (
        count_output_files(
            spark.range(ROWS, numPartitions=1).withColumn("day", F.lit(1))
        )
        == 3
    )
    assert (
        count_output_files(
            spark.range(ROWS, numPartitions=8).withColumn("day", F.col("id") % 10)
        )
        == 10
    )


def write_fact_table(lake):
    raw_df = make_large_raw_df(lake.spark)
    fx_rates_df = silver.fx_rates(raw_rates(lake.spark), DEVELOPMENT)
    lake[tables.CUSTOMER_MAP].overwrite(silver.customer_map(raw_df, DEVELOPMENT))
    fact_df = gold.fact_transactions(
        silver.transactions(raw_df, DEVELOPMENT), fx_rates_df
    )
    return lake[tables.FACT].overwrite(fact_df, clustered=True)


def test_late_label_updates_do_not_shuffle_fact_table_or_write_it_twice(
    spark, lake, shuffled_per_row
):
    write_fact_table(lake)
    base_update = {
        "source_sha256": "f1",
        "is_fraud": True,
        "labeled_at": at("2025-02-01"),
    }
    label_updates = [
        base_update | {"label_id": row_number, "source_row": row_number}
        for row_number in (1, ROWS - 1)
    ]
    updates_df = make_input_df(spark, "label_updates", label_updates)
    assert shuffled_per_row(lambda: refresh.restate_labels(updates_df, lake)) < 20
    assert spark.read.parquet(lake[tables.FACT].swap_path).count() == 2
    assert_same_rows(
        lake[tables.DAILY_FRAUD].read().select("txn_count", "fraud_count"),
        [(ROWS // 2, 31)] * 2,
    )


def test_merge_crash_during_file_move_does_not_lose_or_duplicate_rows(
    lake, monkeypatch
):
    def move_then_fail(source, target, original_move=Location.move_to):
        original_move(source, target)
        raise OSError("made-up crash")

    table = lake[tables.FACT]
    updates_df = (
        write_fact_table(lake).filter("is_fraud").withColumn("txn_type", F.lit("GIFT"))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Location, "move_to", move_then_fail)
        table.merge(updates_df, ["txn_id"])
    expected = [("GIFT", 60), ("PAYMENT", ROWS - 60)]
    assert_same_rows(table.read().groupBy("txn_type").count(), expected)
    table.recover()
    assert_same_rows(
        lake.spark.read.parquet(table.path).groupBy("txn_type").count(), expected
    )


def test_validated_build_does_not_shuffle_raw_rows_already_clustered_by_date(
    spark, lake, shuffled_per_row
):
    txn_types_df = make_input_df(spark, "txn_types", [{"txn_type": "PAYMENT"}])
    amount_columns = {
        name: F.pmod(F.xxhash64("source_row", F.lit(name)), 10**9).cast("string")
        for name in MONEY_COLUMNS
    }
    raw_df = make_large_raw_df(spark).withColumns(amount_columns)
    sources = {
        BRONZE: raw_df,
        BRONZE_RATES: raw_rates(spark),
        build.TYPE_LIST_INPUT: txn_types_df,
    }
    assert (
        shuffled_per_row(
            lambda: build.publish_build(
                "first", sources, lake, DEVELOPMENT, gold_checks()
            )
        )
        < 35
    )
    assert lake.served_build() == "first"
    assert [lake[table].read().count() for table in tables.LARGE_TABLES] == [ROWS] * 3


@pytest.mark.parametrize("rows_per_task", [2, 500_000])
def test_unmasking_avoids_collisions_across_key_formats(
    spark, as_on_a_cluster, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "_MAX_JOINED_ROWS", rows_per_task)
    mapped_keys = [
        "6a" * 32,
        "6A" * 32,
        "j" * 32,
        " " + "j" * 32,
        "6a" * 32 + "\n",
        "",
        "Ü" * 16,
    ]
    id_by_key = {key: f"C{index}" for index, key in enumerate(mapped_keys)}
    keys = [
        *mapped_keys,
        None,
        "M1",
        mask_customer_id("unknown"),
        *[mapped_keys[0]] * 20,
    ]
    rows = [(mask_customer_id(str(index)), key, key) for index, key in enumerate(keys)]
    transactions_df = spark.createDataFrame(
        rows, "txn_id string, sender_key string, receiver_key string"
    )
    customer_map_df = spark.createDataFrame(
        [*id_by_key.items(), (None, "nobody")], tables.CUSTOMER_MAP.columns
    )
    unmasked_df = gold.unmask_parties(transactions_df, customer_map_df).select(
        *transactions_df.columns, "sender_customer_id", "receiver_id"
    )
    assert_same_rows(
        unmasked_df,
        [
            (txn_id, key, key, id_by_key.get(key), id_by_key.get(key, key))
            for txn_id, key, _ in rows
        ],
    )

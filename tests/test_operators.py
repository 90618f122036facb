"""Test the skew-tolerant operators against plain Python references, with one key holding a third of the rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallylake.operators.ordered import OrderedGroups, as_of_join
from tallylake.operators.ranking import top_n_per_key
from tallylake.operators.skew import HotKeys, skew_join
from tallylake.operators.timeseries import fill_missing_days, trailing_median
from tallylake.sources.inputs import from_records
from tests.awkward import RandomDataGenerator
from tests.support import assert_same_rows, spark_settings, collect_tuples, values


@pytest.fixture
def records():
    rng = RandomDataGenerator(2)
    keys = [None, *range(1, 200)]
    return [
        {"key": keys[rng.hot(200)], "id": i, "value": rng.mostly(None, range(9), 0.05)}
        for i in range(1_500)
    ]


@pytest.fixture
def rows(spark, records):
    return from_records(spark, records, "key int, id int, value int")


@pytest.fixture
def many_tasks(spark, as_on_a_cluster):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, no_coalesce_conf):
        yield


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_keys_above_per_task_row_threshold_are_hot(rows, as_on_a_cluster):
    hot_keys = HotKeys.measure(rows, ["key"])
    assert hot_keys.row_count == 1_500 and list(hot_keys.ways.values()) == [3]
    assert None in values(rows.filter(hot_keys.covers(["key"])), "key")
    assert not HotKeys.measure(rows, ["id"])


def test_small_tables_have_no_hot_keys(rows):
    assert not HotKeys.measure(rows, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, rows, as_on_a_cluster, how):
    rows = rows.withColumn(
        "key", F.when(F.col("id") % 9 > 0, F.coalesce("key", F.lit(0)))
    )
    lookup_df = from_records(
        spark,
        [{"key": key, "name": f"n{key}"} for key in range(0, 200, 2)],
        "key int, name string",
    )
    assert_same_rows(
        skew_join(rows, lookup_df, ["key"], ["id"], how),
        collect_tuples(rows.join(lookup_df, "key", how)),
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, rows, many_tasks):
    lookup_df = from_records(
        spark,
        [{"key": key, "name": f"n{key}"} for key in range(200)],
        "key int, name string",
    )
    assert largest_task_share(rows.join(lookup_df, "key", "left")) > 0.3
    assert (
        largest_task_share(skew_join(rows, lookup_df, ["key"], ["id"], "left")) < 0.15
    )


def test_ordered_groups_distribute_hot_key_across_partitions(rows, many_tasks):
    assert (
        largest_task_share(
            OrderedGroups.of(rows, ["key"], ["id"]).numbered("place").rows()
        )
        < 0.15
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_group_windows_span_slice_boundaries(request, rows, records, sliced):
    if sliced:
        request.getfixturevalue("many_tasks")
    value_col = F.col("value")
    actual_df = (
        OrderedGroups.of(rows, ["key"], ["id"])
        .look_back(sums={"sum_before": value_col}, nearest={"previous": value_col})
        .look_ahead(sums={"sum_after": value_col}, nearest={"next": value_col})
        .transform(lambda df: df.filter(F.col("id") % 100 == 0))
        .numbered("place")
        .rows()
    )
    expected, row_numbers = [], Counter()
    for row in records[::100]:
        group = [
            other
            for other in records
            if other["key"] == row["key"] and other["value"] is not None
        ]
        before = [other["value"] for other in group if other["id"] < row["id"]]
        after = [other["value"] for other in group if other["id"] > row["id"]]
        row_numbers[row["key"]] += 1
        prev_value = before[-1] if before else None
        next_value = after[0] if after else None
        expected.append(
            (
                *row.values(),
                sum(before),
                prev_value,
                sum(after),
                next_value,
                row_numbers[row["key"]],
            )
        )
    assert_same_rows(actual_df, expected)


def test_as_of_join_is_start_inclusive_and_end_exclusive(spark, as_on_a_cluster):
    periods = [("a", 2, 4), ("a", 4, 5), ("a", 7, None), ("b", 0, 1), (None, 0, None)]
    versions_df = spark.createDataFrame(
        periods, "key string, valid_from int, valid_to int"
    )
    events = [
        (key, time, copy)
        for key in ("a", "b", "c", None)
        for time in (None, *range(9))
        for copy in range(3)
    ]
    events_df = spark.createDataFrame(events, "key string, time int, copy int")
    joined_df = as_of_join(events_df, versions_df, "key", "time", ["copy"])

    def find_valid_from(key, time):
        key_periods = (
            []
            if key is None or time is None
            else [period for period in periods if period[0] == key]
        )
        return next(
            (
                start
                for _, start, end in key_periods
                if start <= time and (end is None or time < end)
            ),
            None,
        )

    expected = [(*event, find_valid_from(*event[:2])) for event in events]
    assert_same_rows(
        joined_df.select("key", "time", "copy", "version.valid_from"), expected
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(rows, capsys):
    top_n_per_key(rows, ["key"], ["id"], 2, "place").explain()
    assert "2, Partial" in capsys.readouterr().out


def test_fill_missing_days_flags_gaps_and_forward_fills_through_end_date(spark):
    daily_df = spark.createDataFrame(
        [(date(2025, 1, 1), 5), (date(2025, 1, 3), 6)], "day date, value int"
    )
    filled_df = fill_missing_days(daily_df, [], "day", through=F.lit(date(2025, 1, 4)))
    actual = [
        (day.day, value, is_gap) for day, value, is_gap in collect_tuples(filled_df)
    ]
    assert actual == [(1, 5, False), (2, 5, True), (3, 6, False), (4, 6, True)]


def test_trailing_median_requires_full_window_and_returns_lower_median(spark):
    daily_df = spark.createDataFrame(
        list(enumerate([9, 1, 5, 7])), "day int, value int"
    )
    assert values(
        daily_df.select(trailing_median("value", [], "day", 2).alias("median")),
        "median",
    ) == [None, None, 1, 1]

"""Test estimates against exact counts on data exceeding sketch capacity, and round-trip extracts through the loader."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.ingest.transactions import load_files, read_committed_rows
from tallylake.profiling import estimates, extracts, queries
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import SOURCE_COLUMNS
from tallylake.sources.landing import Landing
from tests.support import make_raw_df, select_from, collect_tuples

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def check_quantiles(actual, type_amount_pairs):
    amounts = defaultdict(list)
    for txn_type, amount in sorted(
        (row for row in type_amount_pairs if row[1] is not None), key=lambda row: row[1]
    ):
        amounts[txn_type].append(amount)
    assert {txn_type: count for txn_type, count, *_ in actual} == {
        name: len(group) for name, group in amounts.items()
    }
    for txn_type, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip(QUANTILES.values(), quantiles):
            min_rank = bisect_left(amounts[txn_type], value) + 1
            max_rank = bisect_right(amounts[txn_type], value)
            tolerance = 0.0005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def check_heavy_receivers(actual, receivers):
    counts = Counter(key for (key,) in receivers if key is not None)
    total = counts.total()
    estimated = {key: estimate for key, _, estimate in actual}
    assert estimated.keys() >= {
        key for key, count in counts.items() if count * 1_000 >= total
    }
    assert all(counts[key] >= 0.0008 * total for key in estimated)
    assert all(
        0 <= estimate - counts[key] <= 0.0002 * total
        for key, estimate in estimated.items()
    )
    assert all(
        receiver_type == ("merchant" if key.startswith("M") else "customer")
        for key, receiver_type, _ in actual
    )


def test_distinct_account_estimates_are_within_tolerance_at_every_grain(spark):
    raw_df = spark.range(120_000).selectExpr(
        "string(id % 241 + 1) as step",
        "concat('C', id % 70001) as nameorig",
        "elt(int(id % 5) + 1, null, '', ' ', 'M1', concat('m', id % 241 div 24)) as namedest",
    )
    periods = defaultdict(list)
    for step, *parties in collect_tuples(raw_df):
        day = date(2025, 1, 1) + timedelta(days=(int(step) - 1) // 24)
        for period in [
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", date(2025, 1, 1)),
        ]:
            periods[period].append(parties)

    actual = collect_tuples(
        estimates.estimate_active_accounts(
            estimates.daily_account_sketches(raw_df, DEVELOPMENT)
        )
    )
    assert sorted(row[:3] for row in actual) == sorted(
        (*period, len(rows)) for period, rows in periods.items()
    )
    for grain, start, _, *estimated in actual:
        for estimate, accounts in zip(estimated, zip(*periods[grain, start])):
            exact = len(set(accounts) - {None, ""})
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_meet_rank_error_bound_and_preserve_decimal_precision(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 4 = 0, null, 'TRANSFER') as txn_type",
        "cast(cast(xxhash64(id) div 10 as decimal(20, 0)) * 0.01 as decimal(18, 2)) as amount_eur",
    )
    check_quantiles(
        collect_tuples(estimates.estimate_amount_quantiles(df, QUANTILES)),
        collect_tuples(df),
    )


def test_heavy_hitters_are_detected_among_many_infrequent_receivers(spark):
    df = spark.range(300_000).selectExpr("""case
            when id % 1000 = 1 then 'just heavy' when id % 1000 = 2 and id < 239000 then 'too light'
            when id % 3 = 0 then 'M1' else string(id)
        end as receiver_key""")
    actual = collect_tuples(
        estimates.estimate_heavy_receivers(df, Decimal("0.001"), Decimal("0.0002"))
    )
    assert {key for key, *_ in actual} == {"M1", "just heavy"}
    check_heavy_receivers(actual, collect_tuples(df))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_queries_are_accurate_on_full_tables(request, spark, folder):
    data_dir = request.getfixturevalue(folder)

    def query_silver(columns):
        return collect_tuples(select_from(data_dir, "silver_transactions", columns))

    check_quantiles(
        collect_tuples(queries.approx_amount_quantiles(spark, data_dir)),
        query_silver("txn_type, amount_eur"),
    )
    check_heavy_receivers(
        collect_tuples(queries.approx_heavy_receivers(spark, data_dir)),
        query_silver("receiver_key"),
    )
    overall_df = queries.approx_distinct_accounts(spark, data_dir).filter(
        F.col("grain") == "all"
    )
    expected = [
        (first_day, count)
        for first_day, count in query_silver("min(event_date), count(event_date)")
        if count
    ]
    assert collect_tuples(overall_df, "period_start", "txn_count") == expected


def test_extract_round_trips_through_source_loader(lake, tmp_path):
    first_day_records = [
        {"step": " 24", "nameorig": ' C"1,\\'},
        {"amount": None},
        {"amount": None},
    ]
    raw_df = make_raw_df(lake.spark, {"step": "25"}, *first_day_records)
    exported_df = extracts.export_as_source(
        extracts.filter_first_hours(raw_df), str(tmp_path / "extract")
    )
    load_files(Landing.at(lake.spark, [str(tmp_path / "extract")]), lake, DEVELOPMENT)
    expected = collect_tuples(
        raw_df.filter("source_row > 1").fillna(""), *SOURCE_COLUMNS.values()
    )
    assert collect_tuples(exported_df) == expected
    assert (
        collect_tuples(
            read_committed_rows(lake).orderBy("source_row"), *SOURCE_COLUMNS.values()
        )
        == expected
    )

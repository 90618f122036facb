"""Quality gates that run a suite of checks and decide whether to block the pipeline."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import total
from tallylake.operators.reshape import ROLLED_UP_ROWS, union_all
from tallylake.sources.inputs import from_records
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage

logger = logging.getLogger(__name__)

GATE_RESULTS = TableSpec(
    "ops.gate_results",
    "gate string, table_name string, check_name string, failures bigint, status string",
    partition_by=("gate",),
)
GATE_VERDICTS = TableSpec(
    "ops.gate_verdicts",
    "gate string, passed bigint, warned bigint, failed bigint, is_blocked boolean",
    partition_by=("gate",),
)


@dataclass(frozen=True)
class Rollup:
    """A pre-aggregation that groups a table by `keys`, totals the `sums` columns and counts rows per group."""

    table: TableSpec
    keys: tuple[str, ...] = ()
    sums: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Check:
    """A named data quality check on a table. Set exactly one of `bad_row`, `bad_value` or `violations`.

    Attributes:
        bad_row: Predicate whose matching rows count as failures.
        bad_value: Expression whose distinct values count as failures. Must be null for valid rows.
        violations: Function of `table` and the `also_reads` tables whose output rows count as failures.
            If the output has a `failures` column, that column is summed instead.
        rollups: Aggregates passed to `violations` instead of large tables. All checks must use the same rollup per table.
        warn_only: If true, failures are reported as warnings and do not block the pipeline.
    """

    table: TableSpec
    name: str
    _: KW_ONLY
    bad_row: Column | None = None
    bad_value: Column | None = None
    violations: Callable[..., DataFrame] | None = None
    also_reads: tuple[TableSpec, ...] = ()
    rollups: tuple[Rollup, ...] = ()
    warn_only: bool = False

    @property
    def reads(self) -> tuple[TableSpec, ...]:
        """All input tables of the check."""
        return (self.table, *self.also_reads)


@dataclass(frozen=True)
class Verdict:
    """The outcome of a quality gate: the persisted `results` and the number of checks per status."""

    results: DataFrame
    status_counts: Counter

    @property
    def is_blocked(self) -> bool:
        """Whether any check failed. Warnings do not block."""
        return self.status_counts["fail"] > 0


def evaluate(
    checks: Sequence[Check], tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one row per check with its `failures` count and a `status` of pass, warn or fail.

    All `bad_row`, `bad_value` and rollup-based checks on a table share a single scan.
    """
    checks_by_table = defaultdict(dict)
    for index, check in enumerate(checks):
        if check.violations is None:
            checks_by_table[check.table][f"check_{index}"] = check
    aggregates = {
        table: _aggregate_rollup(tables[table], Rollup(table), batch)
        for table, batch in checks_by_table.items()
    }
    for rollup in {
        rollup
        for check in checks
        for rollup in check.rollups
        if rollup.table in check.reads
    }:
        aggregates[rollup.table] = stage(
            _aggregate_rollup(
                tables[rollup.table], rollup, checks_by_table.get(rollup.table, {})
            ),
            "tallies",
        )

    results = [
        _evaluate_rollup_checks(aggregates[table], batch)
        for table, batch in checks_by_table.items()
    ]
    for check in checks:
        if check.violations is not None:
            rollup_tables = [rollup.table for rollup in check.rollups]
            inputs = [
                aggregates[table] if table in rollup_tables else tables[table]
                for table in check.reads
            ]
            violations = check.violations(*inputs)
            failure_count = (
                total("failures") if "failures" in violations.columns else F.count("*")
            )
            results.append(
                violations.agg(
                    F.array(_result_struct(check, failure_count)).alias("results")
                )
            )
    return union_all(results).select(F.inline("results"))


def run_gate(
    gate_name: str,
    checks: Sequence[Check],
    tables: Mapping[TableSpec, DataFrame],
    lake: Lake,
) -> Verdict:
    """Evaluate all checks without failing fast, then persist the results and the verdict."""
    results = (
        lake[GATE_RESULTS]
        .replace_partition(gate_name, evaluate(checks, tables))
        .drop("gate")
    )
    status_counts = Counter(row.status for row in results.select("status").collect())
    verdict = Verdict(results, status_counts)
    summary = {
        "gate": gate_name,
        "passed": status_counts["pass"],
        "warned": status_counts["warn"],
        "failed": status_counts["fail"],
        "is_blocked": verdict.is_blocked,
    }
    lake[GATE_VERDICTS].replace_partition(
        gate_name, from_records(lake.spark, [summary], GATE_VERDICTS.columns)
    )
    logger.log(
        logging.WARNING if verdict.is_blocked else logging.INFO,
        "Quality gate: %s",
        summary,
    )
    return verdict


def _aggregate_rollup(
    df: DataFrame, rollup: Rollup, checks: Mapping[str, Check]
) -> DataFrame:
    # Group by the invalid values to avoid the row expansion caused by multiple distinct aggregations.
    bad_values = [
        check.bad_value.alias(name)
        for name, check in checks.items()
        if check.bad_value is not None
    ]
    bad_row_counts = [
        F.count_if(check.bad_row).alias(name)
        for name, check in checks.items()
        if check.bad_row is not None
    ]
    sums = [F.sum(name).alias(name) for name in rollup.sums]
    return df.groupBy(*rollup.keys, *bad_values).agg(
        F.count("*").alias(ROLLED_UP_ROWS), *sums, *bad_row_counts
    )


def _evaluate_rollup_checks(
    rollup_df: DataFrame, checks: Mapping[str, Check]
) -> DataFrame:
    counts = {
        name: (total if check.bad_value is None else F.count_distinct)(name)
        for name, check in checks.items()
    }
    return rollup_df.agg(
        F.array(
            *(_result_struct(checks[name], count) for name, count in counts.items())
        ).alias("results")
    )


def _result_struct(check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(check.table.short_name).alias("table_name"),
        F.lit(check.name).alias("check_name"),
        failure_count.alias("failures"),
        F.when(failure_count == 0, "pass")
        .otherwise("warn" if check.warn_only else "fail")
        .alias("status"),
    )

"""Rebuild the warehouse from the raw layer and publish it once its data quality checks pass."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.fraud.labels import LABELED, with_verdicts
from tallylake.functions.money import MONEY_TOTAL_TYPE
from tallylake.ingest.rates import BRONZE_RATES
from tallylake.ingest.transactions import (
    BRONZE,
    read_committed_rows,
    read_manifests,
    raw_event_date,
)
from tallylake.operations.history import CHECK_RESULTS
from tallylake.operators.layout import repartition_for_write
from tallylake.operators.reshape import union_with_label
from tallylake.quality.gates import Check, evaluate
from tallylake.session import run_concurrently
from tallylake.settings import Settings
from tallylake.sources.inputs import LINEAGE, MONEY_COLUMNS, SCHEMAS, from_records, load
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage
from tallylake.warehouse import gold, silver, tables

Tables = Mapping[TableSpec, DataFrame]

TYPE_LIST_INPUT = TableSpec("input.txn_types", SCHEMAS["txn_types"])
_WELL_FILLED_FOLDER = 100_000
_EUR_COLUMNS = {
    tables.TRANSACTIONS: "amount_eur",
    tables.FACT: "amount_eur",
    tables.SUSPICIOUS: "amount_eur",
    tables.DAILY_BY_TYPE: "txn_value_eur",
    tables.DAILY_FRAUD: "fraud_value_attempted_eur",
}


@dataclass(frozen=True)
class Model:
    """A target table, the transformation that computes it, and its input tables."""

    table: TableSpec
    compute: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...]

    def rows(self, available_tables: Tables) -> DataFrame:
        """Compute the target table from its inputs."""
        return self.compute(*(available_tables[table] for table in self.inputs))


@dataclass
class BuildResult:
    """The outcome of a build.

    Attributes:
        tables: The source tables, plus every written table as read back from storage.
        results: One record per model and check: `unique_id`, `status` and, for checks, `failures`.
    """

    tables: dict[TableSpec, DataFrame]
    results: list[dict] = field(default_factory=list)

    @property
    def failures(self) -> list[dict]:
        """The results of the failed checks."""
        return [result for result in self.results if result["status"] == "fail"]

    def note(
        self, kind: str, name: str, status: str, failures: int | None = None
    ) -> None:
        """Record the status of a model or check."""
        self.results.append(
            {
                "unique_id": f"{kind}.tallylake.{name}",
                "status": status,
                "failures": failures,
            }
        )

    def result_rows(self, spark: SparkSession, build_id: str) -> DataFrame:
        """Return the results as a DataFrame with the `CHECK_RESULTS` schema."""
        return from_records(
            spark,
            [{"run_id": build_id, **result} for result in self.results],
            CHECK_RESULTS.columns,
        )


def get_model_tiers(settings: Settings, strict: bool = False) -> list[list[Model]]:
    """Return all models in three tiers, each depending only on the sources and earlier tiers."""
    return [
        [
            Model(
                tables.TRANSACTIONS,
                partial(silver.transactions, settings=settings, strict=strict),
                (BRONZE,),
            ),
            Model(
                tables.FX_RATES,
                partial(silver.fx_rates, settings=settings),
                (BRONZE_RATES,),
            ),
            Model(
                tables.CUSTOMER_MAP,
                partial(silver.customer_map, settings=settings),
                (BRONZE,),
            ),
            Model(tables.TYPE_LIST, lambda df: df, (TYPE_LIST_INPUT,)),
        ],
        [
            Model(
                tables.FACT,
                gold.fact_transactions,
                (tables.TRANSACTIONS, tables.FX_RATES),
            ),
            Model(tables.DIM_DATE, gold.dim_date, (tables.TRANSACTIONS,)),
            Model(tables.DIM_TXN_TYPE, gold.dim_txn_type, (tables.TYPE_LIST,)),
        ],
        [
            Model(
                tables.SUSPICIOUS,
                gold.suspicious_transactions,
                (tables.FACT, tables.CUSTOMER_MAP),
            ),
            Model(tables.DAILY_BY_TYPE, gold.daily_by_type, (tables.FACT,)),
            Model(tables.DAILY_FRAUD, gold.daily_fraud, (tables.FACT,)),
            Model(tables.RULE_PERFORMANCE, gold.rule_performance, (tables.FACT,)),
        ],
    ]


def load_sources(
    spark: SparkSession, data_dir: str, only: Collection[TableSpec] | None = None
) -> Tables:
    """Load all build sources, or `only` the given ones, from a directory of input tables."""
    input_names = {
        BRONZE: "raw_transactions",
        BRONZE_RATES: "raw_rates",
        TYPE_LIST_INPUT: "txn_types",
    }
    return {
        table: load(spark, data_dir, input_names[table])
        for table in only or input_names
    }


def load_bronze_sources(lake: Lake, txn_types_df: DataFrame) -> Tables:
    """Load the build sources from a lake's ingested data, including any late-arriving fraud labels.

    If bronze consists of small files, its date partition column is dropped. The build then repartitions
    the rows instead of propagating the small files to silver and gold.
    """
    raw_df = read_committed_rows(lake)
    avg_rows_per_partition = (
        read_manifests(lake)
        .select(F.inline("day_rows"))
        .agg(F.avg("row_count"))
        .first()[0]
    )
    if (avg_rows_per_partition or 0) < _WELL_FILLED_FOLDER:
        raw_df = raw_df.drop("event_date")
    label_sources = {LABELED: lake[LABELED].read()} if lake[LABELED].exists() else {}
    return {
        BRONZE: raw_df,
        BRONZE_RATES: lake[BRONZE_RATES].read(),
        TYPE_LIST_INPUT: txn_types_df,
        **label_sources,
    }


def publish_build(
    build_id: str,
    sources: Tables,
    lake: Lake,
    settings: Settings,
    checks: Sequence[Check] = (),
    strict: bool = False,
    skip_downstream: bool = True,
) -> BuildResult:
    """Build all tables as a draft, store the check results, and publish the draft if no check failed.

    This is write-audit-publish: after a failed check or a crash, readers still see the complete previous build.
    """
    draft = lake.draft()
    build = build_tables(sources, draft, settings, checks, strict, skip_downstream)
    lake[CHECK_RESULTS].append(build.result_rows(lake.spark, build_id).coalesce(1))
    if not build.failures:
        draft.publish(build_id)
    return build


def build_tables(
    sources: Tables,
    lake: Lake,
    settings: Settings,
    checks: Sequence[Check] = (),
    strict: bool = False,
    skip_downstream: bool = True,
    only: Collection[TableSpec] | None = None,
) -> BuildResult:
    """Overwrite every table in an unpublished lake, or `only` the given tables and their upstream dependencies.

    After each tier, checks whose inputs are all available run against the stored tables. With
    `skip_downstream`, a failed check skips every later model that depends on a table the check read.
    """
    build = BuildResult(dict(sources))
    blocked_tables, pending_checks = set(), list(checks)

    def write_model(model: Model) -> DataFrame:
        inputs = build.tables
        if model.table == tables.TRANSACTIONS:
            inputs = inputs | {BRONZE: _cluster_by_day(inputs[BRONZE], settings)}
        if model.table == tables.FACT and LABELED in inputs:
            return lake[model.table].overwrite(
                with_verdicts(model.rows(inputs), inputs[LABELED])
            )
        return lake[model.table].overwrite(
            model.rows(inputs), clustered=model.table in tables.LARGE_TABLES
        )

    for tier in _select_required_models(only, get_model_tiers(settings, strict)):
        usable_tables = build.tables.keys() - blocked_tables
        ready_models = [
            model for model in tier if usable_tables.issuperset(model.inputs)
        ]
        written_dfs = run_concurrently(
            lake.spark, [partial(write_model, model) for model in ready_models]
        )
        build.tables.update(zip((model.table for model in ready_models), written_dfs))
        for model in tier:
            build.note(
                "model",
                model.table.name,
                "success" if model in ready_models else "skipped",
            )

        if ready_checks := [
            check for check in pending_checks if build.tables.keys() >= set(check.reads)
        ]:
            pending_checks = [
                check for check in pending_checks if check not in ready_checks
            ]
            results = {
                (row.table_name, row.check_name): row
                for row in evaluate(ready_checks, build.tables).collect()
            }
            for check in ready_checks:
                result = results[check.table.short_name, check.name]
                build.note(
                    "check",
                    f"{check.table.name}.{check.name}",
                    result.status,
                    result.failures,
                )
                blocked_tables.update(
                    check.reads if skip_downstream and result.status == "fail" else ()
                )

    for check in pending_checks:
        build.note("check", f"{check.table.name}.{check.name}", "skipped")
    return build


def preview_tables(
    sources: Tables, settings: Settings, targets: Collection[TableSpec]
) -> Tables:
    """Compute the target tables as a build would, but with null balances, since no check reads them.

    The raw strings are parsed once into a narrow staged copy. Transaction- and customer-level tables stay lazy
    plans over that copy, so their long hashes are never stored. The small tables are materialized once.
    """
    null_balances = dict.fromkeys(MONEY_COLUMNS[1:], F.lit(None).cast("string"))
    typed_df = stage(
        silver.parse_numeric_columns(sources[BRONZE].withColumns(null_balances)),
        "typed",
    )
    available_tables = {**sources, BRONZE: typed_df}

    def compute_model(model: Model) -> DataFrame:
        if model.table == tables.TRANSACTIONS:
            return silver.mask_transactions(typed_df, settings)
        df = model.rows(available_tables)
        return (
            df
            if model.table in tables.LARGE_TABLES
            else stage(df, model.table.short_name)
        )

    for tier in _select_required_models(targets, get_model_tiers(settings)):
        tier_dfs = run_concurrently(
            sources[BRONZE].sparkSession,
            [partial(compute_model, model) for model in tier],
        )
        available_tables.update(zip((model.table for model in tier), tier_dfs))
    return {**available_tables, **sources}


def summarise_tables(
    lake: Lake, specs: Sequence[TableSpec] = tables.ALL_TABLES
) -> DataFrame:
    """Return the row count and, where applicable, the EUR total of each table, all read from the same build."""
    lake = lake.pinned()

    def compute_metrics(table: TableSpec) -> DataFrame:
        total_eur = F.sum(_EUR_COLUMNS[table]) if table in _EUR_COLUMNS else F.lit(None)
        return (
            lake[table]
            .read()
            .agg(
                F.count("*").alias("row_count"),
                total_eur.cast(MONEY_TOTAL_TYPE).alias("total_eur"),
            )
        )

    return union_with_label(
        {table.name: compute_metrics(table) for table in specs}, "table_name"
    )


def _cluster_by_day(raw: DataFrame, settings: Settings) -> DataFrame:
    """Cluster raw rows into few days per task, so silver and the fact table are written without a shuffle.

    Input with an `event_date` column is already partitioned by day. Otherwise the distribution is measured
    and, if days are scattered across tasks, the rows are shuffled now, before hash columns widen them.
    """
    if "event_date" in raw.columns:
        return raw
    return repartition_for_write(
        raw.withColumn("event_date", raw_event_date(settings)), ["event_date"], LINEAGE
    )


def _select_required_models(
    targets: Collection[TableSpec] | None, all_tiers: list[list[Model]]
) -> list[list[Model]]:
    if targets is None:
        return all_tiers
    required_tables = set(targets)
    for tier in reversed(all_tiers):
        required_tables.update(
            [
                table
                for model in tier
                if model.table in required_tables
                for table in model.inputs
            ]
        )
    return [
        [model for model in tier if model.table in required_tables]
        for tier in all_tiers
    ]

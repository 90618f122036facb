"""Registry of named reports, served from lake tables with role-based access control."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.fraud import labels
from tallylake.functions.dates import ALL_DAYS, DateRange
from tallylake.operations import alerts, history, monitors
from tallylake.reports import finance, risk
from tallylake.reports.access import read_as_role
from tallylake.settlement.reconcile import BREAKS
from tallylake.sources.lake import Lake, TableSpec
from tallylake.streaming.cards import MERCHANT_HOURS, VELOCITY_ALERTS
from tallylake.streaming.settlements import SETTLEMENT_MATCHES
from tallylake.streaming.transactions import LIVE_FACT, LIVE_RULE_PERFORMANCE
from tallylake.warehouse.tables import (
    DAILY_BY_TYPE,
    DAILY_FRAUD,
    DIM_TXN_TYPE,
    FACT,
    RULE_PERFORMANCE,
    SUSPICIOUS,
    TRANSACTIONS,
)


@dataclass
class Request:
    """The caller's role and report parameters. Each report uses only the parameters that apply to it.

    `request[table]` reads a table. Within a request, all warehouse tables are pinned to the same build.
    `as_of` determines which dates are provisional.
    """

    lake: Lake
    role: str
    days: DateRange = ALL_DAYS
    review_date: date | None = None
    run_id: str | None = None
    measure: str = "eur_m"
    as_of: date = field(default_factory=lambda: datetime.now(UTC).date())

    def __post_init__(self) -> None:
        self.lake = self.lake.pinned()

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return read_as_role(self.role, self.lake, table)

    def selected(self, table: TableSpec) -> DataFrame:
        """Read a table filtered to the requested date range, ordered by date."""
        return self[table].filter(self.days.holds()).orderBy("event_date")


REPORTS: dict[str, Callable[[Request], DataFrame]] = {
    "risk-kpis": lambda req: risk.kpis(req[FACT], {"selected": req.days}),
    "fraud-by-type": lambda req: risk.fraud_rate_by_type(
        req[DAILY_BY_TYPE], req[DIM_TXN_TYPE], req.days
    ),
    "fraud-trend": lambda req: risk.fraud_trend(req[DAILY_FRAUD], req.days),
    "daily-fraud": lambda req: req.selected(DAILY_FRAUD).withColumn(
        "is_provisional", labels.is_provisional(req.as_of)
    ),
    "overturned-labels": lambda req: labels.restated_outcomes(
        req.selected(labels.LABELED)
    ).filter("is_changed"),
    "rule-trend": lambda req: req[RULE_PERFORMANCE].orderBy("week_start"),
    "review-dates": lambda req: risk.review_dates(req[SUSPICIOUS]),
    "review-list": lambda req: risk.review_list(req[SUSPICIOUS], req.review_date),
    "finance-kpis": lambda req: finance.kpis(
        req[DAILY_BY_TYPE], req[DAILY_FRAUD], {"selected": req.days}
    ),
    "daily-volume": lambda req: finance.daily_volume(
        req[DAILY_BY_TYPE], [req.measure], req.days
    ),
    "daily-volume-pivot": lambda req: finance.daily_volume_pivot(
        req[DAILY_BY_TYPE], req.days
    ),
    "monthly-summary": lambda req: finance.monthly_summary(
        req[DAILY_BY_TYPE], req.days
    ),
    "settlement-breaks": lambda req: req[BREAKS].orderBy(
        F.abs("gap_eur").desc(), "payment_id"
    ),
    "live-risk-kpis": lambda req: risk.kpis(req[LIVE_FACT], {"selected": req.days}),
    "live-rule-trend": lambda req: req[LIVE_RULE_PERFORMANCE].orderBy("week_start"),
    "merchant-hours": lambda req: req.selected(MERCHANT_HOURS),
    "card-bursts": lambda req: req.selected(VELOCITY_ALERTS),
    "unsettled-payments": lambda req: req.selected(SETTLEMENT_MATCHES).filter(
        F.col("line_no").isNull()
    ),
    "freshness": lambda req: monitors.freshness(req[TRANSACTIONS]),
    "volume-anomalies": lambda req: monitors.volume_anomalies(req[FACT]),
    "run-status": lambda req: history.run_status(req[history.RUN_LOG]),
    "recent-runs": lambda req: history.recent_runs(req[history.RUN_LOG]),
    "run-steps": lambda req: history.run_steps(req[history.RUN_LOG], req.run_id),
    "build-results": lambda req: history.summarize_check_results(
        req[history.CHECK_RESULTS]
    ),
    "daily-digest": lambda req: monitors.daily_digest(req[history.RUN_LOG]),
    "incidents": lambda req: monitors.failure_incidents(req[history.RUN_LOG]),
    "late-loads": lambda req: monitors.late_loads(req[history.RUN_LOG], req.lake.env),
    "alerts": lambda req: req[alerts.ALERTS]
    .drop("month")
    .orderBy("raised_at", ascending=False),
}

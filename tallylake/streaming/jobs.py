"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from tallylake.streaming import cards, customers, settlements, transactions


class Job(NamedTuple):
    """A job's input names, and a function that builds its writer from the input streams, a lake and the settings."""

    inputs: tuple[str, ...]
    writer: Callable[..., DataStreamWriter]


JOBS = {
    "facts": Job(("raw_transactions",), transactions.append_facts),
    "rule-performance": Job(("raw_transactions",), transactions.track_rule_performance),
    "card-payments": Job(("card_payments",), cards.store_payments),
    "merchant-hours": Job(("card_payments",), cards.track_merchant_hours),
    "card-velocity": Job(("card_payments",), cards.track_velocity),
    "settlement-matches": Job(
        ("card_payments", "settlement_lines"),
        lambda payments_df, lines_df, lake, _settings: settlements.match_settlements(
            payments_df, lines_df, lake
        ),
    ),
    "customers": Job(("customer_changes",), customers.follow_changes),
}

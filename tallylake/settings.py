"""Business parameters shared by all jobs."""

from dataclasses import dataclass, field
from datetime import date, datetime

TXN_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")
CARD_STATUSES = ("approved", "declined")


@dataclass(frozen=True)
class Settings:
    """Configuration for a lake.

    The salt, anchor and bucket count determine the stored keys and partition layout, so they must not
    change during the lifetime of the lake.

    Attributes:
        salt: Secret that is hashed together with every customer ID.
        anchor: UTC timestamp of step 1. The source measures time in one-hour steps.
        quote_currencies: Currencies that require a rate for every day. The fact table uses USD.
        first_rate_date: Start date for the initial rate load into an empty table. It is well before the
            anchor, so a rate can be forward-filled if the first day is a holiday.
        amount_limit: Maximum amount in EUR allowed for any type except TRANSFER.
        flag_threshold: The upstream rule blocks transfers strictly above this amount in EUR.
        customer_buckets: Number of bucket partitions in the customer table.
    """

    salt: str = field(repr=False)
    anchor: datetime = datetime(2025, 1, 1)
    quote_currencies: tuple[str, ...] = ("USD", "GBP")
    first_rate_date: date = date(2024, 12, 23)
    amount_limit: int = 10_000_000
    flag_threshold: int = 200_000
    customer_buckets: int = 16

    def __post_init__(self) -> None:
        if not self.salt:
            raise ValueError(
                "The salt must not be empty: unsalted IDs can be recovered by guessing"
            )


# This salt is public and provides no protection. Use it with synthetic data only.
DEVELOPMENT = Settings(salt="dev-only-salt")

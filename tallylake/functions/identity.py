"""Surrogate keys for transactions and pseudonymization of customer IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def transaction_id(file_digest: Column, row_number: Column) -> Column:
    """Build a deterministic surrogate key from the file digest and row number, as the source has no natural key."""
    return F.sha2(F.concat(file_digest, F.lit(":"), row_number.cast("string")), 256)


def mask_id(customer_id: Column, salt: str) -> Column:
    """Return the salted SHA-256 of an ID. Nulls are preserved so missing IDs are not treated as one customer."""
    return F.sha2(F.concat(F.lit(salt), customer_id), 256)


def pack_key(key: Column) -> Column:
    """Encode a key as binary to reduce shuffle size. Only a lowercase hex SHA-256 encodes to exactly 32 bytes."""
    padded = F.when(F.octet_length(key) < 32, key).otherwise(F.concat(F.lit(" "), key))
    return F.when(key.rlike(r"\A[0-9a-f]{64}\z"), F.unhex(key)).otherwise(
        padded.cast("binary")
    )


def unpack_key(packed: Column) -> Column:
    """Decode a key encoded by `pack_key` back to the original string."""
    size = F.octet_length(packed)
    unpadded = F.when(size < 32, packed).otherwise(F.substr(packed, F.lit(2)))
    return F.when(size == 32, F.lower(F.hex(packed))).otherwise(unpadded.cast("string"))


def is_merchant(account_id: Column) -> Column:
    """Return whether an ID belongs to a merchant. Merchant IDs are not personal data and need no masking."""
    return account_id.startswith("M")


def account_type(account_id: Column) -> Column:
    """Classify an ID as `merchant` or `customer`. Unrecognized IDs default to `customer`, so they are masked."""
    return F.when(is_merchant(account_id), "merchant").otherwise("customer")

"""Bloom filtering before joins, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 20


def split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may exist in `other` and those whose key definitely does not.

    Only a Bloom filter of the keys is broadcast, capped at about a million 64-bit words regardless of key count.
    More keys only add false positives, which the subsequent exact join removes. Key columns must have the
    same names and types on both sides. Null keys compare equal.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_MAX_WORDS))
    bit_mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    # This predicate is never null, so Spark keeps the outer join and does not reorder later joins ahead of it.
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key exists in `other`, plus any false positives. See `split_by_keys`."""
    return split_by_keys(rows, other, keys)[0]

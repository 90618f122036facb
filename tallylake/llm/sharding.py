"""Balanced sharding by consistent hashing, as in the Maglev load balancer (Eisenbud et al., 2016).

Each shard has its own preference list over the slots of a lookup table, and shards claim their next free slot
in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves few
rows beyond its own. Assigning a row takes one hash and one lookup, using only built-in functions.
"""

import hashlib
import itertools
import json
import math
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.frames import unique_column_name
from tallylake.sources.filesystem import PARQUET_OPTIONS

# The lookup table is broadcast. Its size depends only on the slot count, which is capped.
DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_003


def build_lookup_table(
    shards: Collection[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot.

    `slots` must be prime so that each preference list covers every slot. Keep it fixed for the lifetime
    of a dataset, and above 100 times the shard count to keep shard sizes within 1% of each other.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(set(shards)) <= slots:
        raise ValueError(f"There must be between 1 and {slots} shards")
    shard_by_slot = [None] * slots
    round_robin = itertools.cycle(
        [(shard, _preferences(shard, slots)) for shard in sorted(set(shards))]
    )
    for shard, preferred_slots in itertools.islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferred_slots if shard_by_slot[slot] is None)
        ] = shard
    return shard_by_slot


def assign_shards(
    rows: DataFrame, key: str, shards: Collection[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add the `slot` that each row's key hashes to, and the `shard` that owns it. No shuffle is required.

    Keys are hashed as strings, so their integer type does not matter. Rows with equal keys share a shard, as
    do all rows with a null key. Other columns, including text of any length, pass through unread, but existing
    `slot` and `shard` columns are overwritten. Empty input yields empty output.
    """
    shard_by_slot = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, slots))), "array<int>"
    )
    slot_column = unique_column_name(rows, "slot")
    shard_column = unique_column_name(rows, "shard")
    lookup_table = rows.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias(slot_column, shard_column)
    )
    key_slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    sharded = rows.join(F.broadcast(lookup_table), key_slot == F.col(slot_column))
    return sharded.drop("slot", "shard").withColumnsRenamed(
        {slot_column: "slot", shard_column: "shard"}
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet dataset partitioned by `shard`, and read them back.

    Large shards are written by multiple tasks. Fails if `path` already exists.
    """
    sharded.hint("rebalance", "shard").write.options(**PARQUET_OPTIONS).partitionBy(
        "shard"
    ).parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _preferences(shard: int, slots: int) -> Iterator[int]:
    digest = hashlib.blake2b(str(shard).encode(), digest_size=16).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:]) % (slots - 1) + 1
    return (position % slots for position in itertools.count(offset, stride))

"""Place keys on shards through a permutation-filled lookup table.

Every shard walks the slots of a prime-sized table in an order of its own. The shards take turns, each claiming its
next free slot, until the table is full. All shards get the same number of slots give or take one, and adding or
removing a shard moves few keys. The table has a fixed size, so it is broadcast; a key's place is one hash and one look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number at each slot. ``size`` must be a prime above the number of shards; names must differ."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one and at most the table's size")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be a prime")
    turns = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        turns.append([int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1])
    table, left = [-1] * size, size
    while left:
        for number, turn in enumerate(turns):
            if not left:
                break
            while table[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % size
            table[turn[0]] = number
            left -= 1
    return table


def place(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """(key, slot, shard) for every row. Equal keys share a shard; null is a key like any other. Other columns are ignored."""
    table = rows.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(fill_table(shards, size))], "slot long, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size))
    return rows.select(F.col(key), slot.alias("slot")).join(F.broadcast(table), "slot").select(key, "slot", "shard")

"""Exact set membership as a column expression, using a Bloom filter cascade.

Follows Larisch et al., "CRLite" (IEEE S&P 2017). The first level stores the member keys, the second
stores the first level's false positives from the universe, the third stores the members that are false
positives of the second, and so on until a level has none. The cascade takes a few bits per member,
regardless of key length, and is exact for every key in the universe. If the members do not fit in one
cascade, both they and the universe are hash-partitioned into shards, with one cascade per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from starmart.llm.frames import staged

# A cascade is sent to every executor in the query plan, where it takes several times its own size.
# This limit fits roughly three million keys.
MAX_BYTES = 8 << 20
# Below this, even a shard with a single member might not fit.
_MIN_BYTES = 64
# A rate of 1/2 would minimize the cascade size, but each level costs a pass over the remaining keys.
_MAX_FALSE_POSITIVE_RATE = 1 / 16


class CascadeTooLargeError(ValueError):
    """Raised when the member keys do not fit in one cascade within the size limit."""


@dataclass(frozen=True)
class KeyShard:
    """A hash partition of keys whose lowest ``n_bits`` hash bits equal ``ending``. Defaults to all keys."""

    n_bits: int = 0
    ending: int = 0

    def has(self, key: Column) -> Column:
        """Return whether the key belongs to this shard."""
        return (
            pmod(xxhash64(key), lit(1 << self.n_bits)) == self.ending
            if self.n_bits
            else lit(True)
        )

    def halves(self) -> list[KeyShard]:
        """Split this shard in two on the next hash bit."""
        return [
            KeyShard(self.n_bits + 1, self.ending + (bit << self.n_bits))
            for bit in (0, 1)
        ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``probes`` hash functions and a bit array packed into 64-bit ``words``."""

    seed: int
    probes: int
    words: np.ndarray

    def bits_of(self, key: Column) -> Column:
        """Return the bit indices that the key hashes to."""
        return transform(
            sequence(lit(1), lit(self.probes)), lambda probe: self._bit(key, probe)
        )

    def admits(self, key: Column) -> Column:
        """Return whether the filter might contain the key, i.e. all of its bits are set."""
        # A single string literal is constant-folded once, whereas an array of literals is planned per element.
        words = split(lit(",".join(map(str, self.words.tolist()))), ",").cast(
            "array<long>"
        )

        def is_set(bit: Column) -> Column:
            return (
                bit_get(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return forall(self.bits_of(key), is_set)

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), lit(64 * len(self.words)))


@dataclass(frozen=True)
class BloomCascade:
    """The Bloom filter levels for one key shard (``share``). The first level stores the member keys."""

    levels: list[BloomFilter]
    share: KeyShard = KeyShard()

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member in this shard. The first level to reject it decides."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.admits(key), is_member).otherwise(depth % 2 == 1)
        return self.share.has(key) & is_member


def build_cascades(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> Iterator[BloomCascade]:
    """Yield cascades of at most ``max_bytes`` each. Every member key in the universe is in exactly one.

    A shard that does not fit is split in two. Cascades are built lazily, so memory use does not grow
    with the number of members as long as the caller consumes them one at a time.
    """
    if max_bytes < _MIN_BYTES:
        raise ValueError(f"A cascade needs room for at least {_MIN_BYTES} bytes.")
    pending_shards = [KeyShard()]
    while pending_shards:
        shard = pending_shards.pop()
        try:
            cascade = build_cascade(members, universe, max_bytes, shard)
        except CascadeTooLargeError:
            pending_shards += shard.halves()
        else:
            yield cascade


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    max_bytes: int = MAX_BYTES,
    shard: KeyShard = KeyShard(),
) -> BloomCascade:
    """Build a cascade that separates the ``key`` values of ``members`` from the rest of ``universe`` in ``shard``.

    Both inputs may contain duplicate keys. The universe is filtered map-side, so only the few keys that pass
    the first level are shuffled. Raises ``CascadeTooLargeError`` before collecting more than ``max_bytes``.
    """
    included, excluded = (
        keys.select("key").filter(shard.has(col("key"))) for keys in (members, universe)
    )
    included = staged(included.distinct())
    n_included = included.count()
    n_excluded = excluded.count()
    levels = []
    while n_included:
        probes = math.ceil(
            -math.log2(min(n_included / max(n_excluded, 1), _MAX_FALSE_POSITIVE_RATE))
        )
        n_words = math.ceil(n_included * probes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise CascadeTooLargeError(
                f"The cascade needs more than {max_bytes} bytes."
            )
        levels.append(
            _populate_filter(
                BloomFilter(len(levels), probes, np.zeros(n_words, np.int64)), included
            )
        )
        matches = excluded.filter(levels[-1].admits(col("key"))).withColumn(
            "held", lit(False)
        )
        keys = (
            matches.union(included.withColumn("held", lit(True)))
            .groupBy("key")
            .agg(F.max("held").alias("held"))
        )
        included, excluded = staged(keys.filter("NOT held").select("key")), included
        n_included, n_excluded = included.count(), n_included
    return BloomCascade(levels, shard)


def _populate_filter(bloom_filter: BloomFilter, keys: DataFrame) -> BloomFilter:
    bits = keys.select(explode(bloom_filter.bits_of(col("key"))).alias("bit"))
    words = bits.groupBy(expr("shiftright(bit, 6) AS place")).agg(
        expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS word")
    )
    pages = words.groupBy(shiftright("place", 12)).agg(
        expr("collect_list(array(place, word)) AS page")
    )
    for (page,) in pages.select("page").coalesce(1).toLocalIterator():
        word_indices, values = np.array(page).T
        bloom_filter.words[word_indices] = values
    return bloom_filter

"""Apply URL allowlist and blocklist rules to pages using only DataFrame operations and no joins."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract,
    struct,
    transform,
    translate,
)

from starmart.llm.bloom_cascade import MAX_BYTES, build_cascades
from starmart.llm.frames import staged, text_or_empty

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block") columns. A rule matches its host and
    all subdomains when its path is a prefix of the URL path, and the longest match wins. Host matching is
    ASCII case-insensitive. A Bloom filter cascade is built over the universe of all candidate rule keys,
    so each page is evaluated within its partition, regardless of host skew. Rule sets too large for a
    cascade of ``max_bytes`` are sharded across several cascades, each requiring a pass over the URLs.

    A URL that is null or lacks ``://`` has an empty host and path. Unmatched pages get a null rule and the
    ``default`` verdict. Ties on rule length prefer the longer host, then "block". A null rule path is
    treated as empty, rules with no host or an invalid verdict are ignored, and duplicate rules count once.
    Long URLs are not truncated, and duplicate pages and null IDs are preserved. Other columns are ignored,
    and either input may be empty.
    """
    url_parts = [
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    # The cascade is exact only for the keys it was built over, so they must not change between build and lookup.
    urls = staged(
        pages.select(
            "page_id",
            _ascii_lower(url_parts[0]).alias("host"),
            url_parts[1].alias("path"),
        )
    )
    valid_rules = rules.select(
        _ascii_lower(col("host")).alias("host"), text_or_empty("path"), "verdict"
    ).filter("host != '' AND verdict IN ('allow', 'block')")
    # Only the distinct path lengths are collected to the driver, not the paths.
    max_labels, path_lengths = valid_rules.selectExpr(
        "max(size(split(host, '[.]')))", "collect_set(length(path))"
    ).first()
    candidate_keys = _candidate_rule_keys(max_labels or 1, path_lengths or [0])
    cascades = build_cascades(
        valid_rules.select(_key(col("host"), col("path"), col("verdict")).alias("key")),
        urls.select(explode(candidate_keys).alias("key")),
        max_bytes,
    )
    best_per_shard = (
        array_max(F.filter(candidate_keys, cascade.contains)) for cascade in cascades
    )
    best_matches = urls.withColumn("best", next(best_per_shard))
    for shard_match in best_per_shard:
        best_matches = staged(best_matches).withColumn(
            "best", greatest("best", shard_match)
        )
    return best_matches.select(
        *urls.columns,
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _candidate_rule_keys(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Return all rule keys that could match the row: every combination of host suffix, path prefix and verdict."""
    hosts = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    paths = array_distinct(
        transform(lit(sorted(path_lengths)), lambda length: left("path", length))
    )

    def build_host_keys(host: Column) -> Column:
        key_pairs = transform(
            paths,
            lambda path: array(
                *(_key(host, path, lit(verdict)) for verdict in ("allow", "block"))
            ),
        )
        return flatten(key_pairs)

    return flatten(transform(hosts, build_host_keys))


def _key(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule key struct whose field order defines rule precedence."""
    lengths = (F.length(host) + F.length(path)).alias("size"), F.length(host).alias(
        "host_size"
    )
    return struct(
        *lengths, verdict.alias("verdict"), host.alias("host"), path.alias("path")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Allow or block URLs by host and path rules, using a Bloom filter cascade instead of a join.

The first level holds the rule keys. The second holds the first level's false positives among the corpus keys, the
third holds the second level's false positives among the rule keys, and so on until no false positives remain. Lookups
are then exact for every key in that corpus (Larisch et al., "CRLite", 2017).

A cascade that would be too large to send to every task is sharded by key hash.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.llm.bloom import BITS_PER_KEY, BloomFilter
from vulncast.llm.expressions import constant_array, let
from vulncast.operators.skew import adaptive_left_join
from vulncast.session import run_concurrently, materialize
from vulncast.sources.filesystem import Folder
from vulncast.sources.tables import overwrite_table

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"
VERDICTS = ("allow", "block")
SHARD_KEYS = 1 << 20
# Small key sets get more bits per key, so that even a very large corpus produces few false positives.
_FILTER_BIT_BUDGET = 1 << 20
_MAX_BITS_PER_KEY = 1024
# With the default bits per key, a level has fewer than one false positive per this many non-member keys.
_KEYS_PER_FALSE_POSITIVE = 32
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class FilterCascade:
    """Bloom filter cascade with exact membership tests for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        bits_per_key: int | None = None,
        max_inline_keys: int | None = None,
    ) -> FilterCascade | None:
        """Build a cascade from two DataFrames that each have a single ``key`` column.

        The universe is scanned once, and only keys that pass the filter are shuffled. If ``max_inline_keys`` is set,
        the cascade can be probed inside array functions, but None is returned if any level exceeds that limit.
        """
        included_df = materialize(members_df.distinct())
        excluded_df = universe_df
        levels = []
        while num_keys := included_df.count():
            if max_inline_keys is not None and num_keys > max_inline_keys:
                return None
            bits = bits_per_key or min(
                _MAX_BITS_PER_KEY, max(BITS_PER_KEY, _FILTER_BIT_BUDGET // num_keys)
            )
            levels.append(
                BloomFilter.of(
                    included_df, len(levels), bits, inline=max_inline_keys is not None
                )
            )
            positives_df = excluded_df.filter(levels[-1].might_contain("key"))
            false_positives_df = (
                positives_df.distinct().join(included_df, "key", "anti")
                if len(levels) == 1
                else positives_df
            )
            included_df, excluded_df = materialize(false_positives_df), included_df
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` passes the first level and is not identified as a false positive by later levels."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default_verdict: str = "allow",
    bits_per_key: int | None = None,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best-matching ``rule``, and the ``verdict``.

    A rule (see ``RULES_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties going to the longer host; a rule listed as both allow and block blocks.
    If no rule matches, ``rule`` is null and ``default_verdict`` applies. Host matching is ASCII case-insensitive.

    A URL that is null or lacks ``://`` has an empty host and path, and long URLs are not truncated. Duplicate rows are
    preserved, and empty input returns an empty DataFrame. Rules without a host or verdict are ignored, and a null rule
    path matches every path.

    Any number of rules is supported. As long as no cascade level exceeds ``shard_keys`` keys, rows are evaluated
    independently without a shuffle, so host skew adds no cost.
    """
    if default_verdict not in VERDICTS:
        raise ValueError(f"A verdict is one of {VERDICTS}.")
    rules_df = materialize(_validate_rules(rules_df))
    rule_sizes = rules_df.agg(
        F.collect_set(_count_host_labels(F.col("host"))),
        F.collect_set(F.length("path")),
    ).first()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    url_parts = {
        "host": _lowercase_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
    }
    parsed_df = pages_df.withColumns(url_parts)

    candidate_keys = _build_candidate_keys(*map(sorted, rule_sizes))
    cascade = FilterCascade.of(
        rules_df.select("key"),
        parsed_df.select(F.explode(candidate_keys).alias("key")),
        bits_per_key,
        shard_keys,
    )
    if cascade is None:
        return _apply_rules_sharded(
            parsed_df,
            candidate_keys,
            rules_df,
            default_verdict,
            bits_per_key,
            shard_keys,
        )
    with_rule_df = parsed_df.withColumn(
        "rule", F.get(F.filter(candidate_keys, lambda key: cascade.contains(key)), 0)
    )
    verdict = _build_verdict_column(F.col("rule"), rules_df, bits_per_key)
    return with_rule_df.withColumn(
        "verdict", F.when(F.col("rule").isNull(), default_verdict).otherwise(verdict)
    )


def _build_verdict_column(
    rule_key: Column, rules_df: DataFrame, bits_per_key: int | None
) -> Column:
    blocklist = FilterCascade.of(
        rules_df.filter(F.col("verdict") == "block").select("key"),
        rules_df.select("key"),
        bits_per_key,
    )
    return F.when(blocklist.contains(rule_key), "block").otherwise("allow")


def _apply_rules_sharded(
    parsed_df: DataFrame,
    candidate_keys: Column,
    rules_df: DataFrame,
    default_verdict: str,
    bits_per_key: int | None,
    shard_keys: int,
) -> DataFrame:
    """Write keys partitioned by shard and probe each shard with its own cascade, so no task needs more than one shard.

    A URL's candidate keys span multiple shards, so its highest-priority match is joined back to the input rows.
    """
    spark = parsed_df.sparkSession
    key = F.col("key")
    address = F.concat("host", "path").alias("address")
    probes_df = parsed_df.select(
        address, F.posexplode(candidate_keys).alias("weakness", "key")
    )
    num_shards = (
        max(rules_df.count(), probes_df.count() // _KEYS_PER_FALSE_POSITIVE)
        // shard_keys
        + 1
    )
    with Folder.scratch(spark, "url-shards") as scratch:
        probes_df, rules_df = (
            overwrite_table(
                df.withColumn("shard", F.pmod(F.hash(key), F.lit(num_shards))),
                scratch.path,
                name,
                ["shard"],
            )
            for name, df in (
                ("probes", probes_df),
                ("rules", rules_df.select("key", "verdict")),
            )
        )

        def write_shard_matches(shard: int) -> DataFrame:
            shard_probes_df, shard_rules_df = (
                df.filter(F.col("shard") == shard) for df in (probes_df, rules_df)
            )
            cascade = FilterCascade.of(
                shard_rules_df.select(key), shard_probes_df.select(key), bits_per_key
            )
            match_struct = F.struct(
                "weakness",
                key,
                _build_verdict_column(key, shard_rules_df, bits_per_key).alias(
                    "verdict"
                ),
            ).alias("hit")
            return scratch.store(
                f"hits/shard={shard}",
                shard_probes_df.filter(cascade.contains(key)).select(
                    "address", match_struct
                ),
            )

        matches_df = spark.read.schema(
            run_concurrently(spark, range(num_shards), write_shard_matches)[0].schema
        ).parquet(scratch / "hits")
        best_matches_df = materialize(
            matches_df.groupBy("address")
            .agg(F.min("hit").alias("hit"))
            .select("address", "hit.*")
        )

    row_struct = F.struct(parsed_df.drop("rule", "verdict")["*"]).alias("row")
    keyed_df = parsed_df.select(
        row_struct, address, F.spark_partition_id().alias("origin")
    )
    return adaptive_left_join(
        keyed_df, best_matches_df, "address", spread_by="origin"
    ).select(
        "row.*",
        key.alias("rule"),
        F.coalesce("verdict", F.lit(default_verdict)).alias("verdict"),
    )


def _validate_rules(rules_df: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    host = _lowercase_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        verdict.isin(*VERDICTS)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    validation_error = F.raise_error(
        F.concat_ws(" ", F.lit("Not a URL rule:"), verdict, host, path)
    )
    key = F.when(is_valid, F.concat(host, path)).otherwise(validation_error)
    complete_df = rules_df.filter(verdict.isNotNull() & (host != ""))
    return complete_df.select(
        verdict, host.alias("host"), path.alias("path"), key.alias("key")
    )


def _build_candidate_keys(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Combine each host suffix with each path prefix, for the sizes used by the rules, highest priority first."""
    host, path = F.col("host"), F.col("path")

    def append_path_prefixes(domain: Column) -> Column:
        prefix_lengths = F.filter(
            constant_array(path_lengths, "int"), lambda length: length <= F.length(path)
        )
        return F.transform(
            prefix_lengths,
            lambda length: F.struct(
                (F.length(domain) + length).alias("length"),
                F.length(domain).alias("host_length"),
                F.concat(domain, F.left(path, length)).alias("key"),
            ),
        )

    suffix_label_counts = F.filter(
        constant_array(label_counts, "int"),
        lambda count: count <= _count_host_labels(host),
    )
    keys_by_domain = F.transform(
        suffix_label_counts,
        lambda count: let(
            F.call_function("substring_index", host, F.lit("."), -count),
            append_path_prefixes,
        ),
    )
    return F.sort_array(F.flatten(keys_by_domain), asc=False)["key"]


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

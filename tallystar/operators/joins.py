"""Many-to-one joins that broadcast only after a size check, and salt the hot keys otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallystar.operators.reshape import union_all
from tallystar.sources.scratch import shared_folder, stage

TINY_BYTES = 64 * 1024
"""Tables this small, such as a calendar, are always broadcast because shuffling the facts is never cheaper."""

HOT_SHARE = 0.001
"""Keys with at least this fraction of the rows are salted. Milder skew is left to adaptive query execution."""

SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLES = 3
MAX_SALTS = 1024

BLOOM_FILTER_WORDS = 1 << 20
"""Maximum Bloom filter size in 64-bit words. The false positive rate is about 3% at ten million keys."""


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which for a stored table is based on its file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is tiny, or within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, TINY_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def hot_keys(df: DataFrame, key: str) -> list:
    """Detect skewed values of ``key`` by sampling. Returns at most ``1 / HOT_SHARE`` values, possibly including null.

    The sample affects only partitioning, never the join result. No keys are reported if ``df`` is small
    enough to broadcast.
    """
    if fits_broadcast(df):
        return []
    sample = df.select(key).sample(SAMPLE_FRACTION, seed=1)
    # The grand total of the rollup has a null key and sorts first.
    top_counts = (
        sample.rollup(key)
        .count()
        .orderBy(desc("count"), key)
        .take(int(1 / HOT_SHARE) + 1)
    )
    return [
        value
        for value, count in top_counts[1:]
        if count >= max(HOT_SHARE * top_counts[0]["count"], MIN_HOT_KEY_SAMPLES)
    ]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_values: Sequence,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting each hot key with the hash of ``spread_by`` to distribute its rows across tasks.

    Only the ``lookup`` rows for hot keys are replicated. The salt is deterministic, so a retried task
    partitions its rows the same way. ``how`` is an inner or any left join. If null is a hot key, its
    rows bypass the join because they can never match.
    """
    if None in hot_values:
        non_null_values = [value for value in hot_values if value is not None]
        joined = salted_join(
            df.where(isnotnull(key)), lookup, key, non_null_values, spread_by, how
        )
        keeps_unmatched = how not in ("inner", "left_semi")
        return (
            joined.unionByName(df.where(isnull(key)), allowMissingColumns=True)
            if keeps_unmatched
            else joined
        )
    if not hot_values:
        return df.join(lookup, key, how)
    num_salts = min(
        MAX_SALTS, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    is_hot = col(key).isin(list(hot_values))
    salted = df.withColumn(
        "_salt", when(is_hot, pmod(xxhash64(spread_by), lit(num_salts))).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0).cast("bigint")
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_lookup_tables(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to each table in ``lookups``, a mapping from join key to lookup table.

    Tables within the broadcast threshold are joined first, without a shuffle. For each remaining table the join
    key is sampled for skew, so ``df`` should be cheap to rescan.
    """
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_values = {key: hot_keys(df, key) for key in shuffle_keys}
    for key in lookups:
        if key not in shuffle_keys:
            df = df.join(broadcast(lookups[key]), key, how)
    for key in shuffle_keys:
        df = salted_join(df, lookups[key], key, hot_values[key], spread_by, how)
    return df


def _find_missing_keys(
    df: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Find the keys of ``df`` missing from each lookup too large to broadcast. Only distinct keys are shuffled."""
    # Require the shared folder regardless of size, so a misconfigured session fails fast rather than once tables grow.
    shared_folder(df.sparkSession)
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup.select(key))
    ]
    if not shuffle_keys:
        return {}
    referenced_keys = df.unpivot([], shuffle_keys, "key", "value").dropna().distinct()
    existing_keys = union_all(
        lookups[key].unpivot([], [key], "key", "value") for key in shuffle_keys
    )
    missing_keys = stage(
        referenced_keys.join(existing_keys, referenced_keys.columns, "left_anti")
    )
    return {
        key: missing_keys.where(col("key") == key).select(col("value").alias(key))
        for key in shuffle_keys
    }


def flag_matches(
    df: DataFrame, lookups: Mapping[str, DataFrame], spread_by: Column | str
) -> DataFrame:
    """Add a boolean ``<key>_found`` column per lookup table, indicating whether the row's key exists in it.

    A table too large to broadcast is replaced by the keys missing from it. That list is usually small enough to
    broadcast, which avoids shuffling ``df``.
    """
    missing_keys = _find_missing_keys(df, lookups)
    key_tables = {
        key: lookup.select(key).distinct() for key, lookup in lookups.items()
    } | missing_keys

    def has_match(key: str) -> Column:
        in_key_table = isnotnull(f"{key}_found")
        return isnotnull(key) & ~in_key_table if key in missing_keys else in_key_table

    flag_tables = {
        key: keys_df.withColumn(f"{key}_found", lit(True))
        for key, keys_df in key_tables.items()
    }
    return join_lookup_tables(df, flag_tables, spread_by, how="left").withColumns(
        {f"{key}_found": has_match(key) for key in lookups}
    )


def filter_matched_rows(
    df: DataFrame, lookups: Mapping[str, DataFrame], spread_by: Column | str
) -> DataFrame:
    """Return the rows that have a match in every lookup table, as defined by ``flag_matches``."""
    missing_keys = _find_missing_keys(df, lookups)
    small_lookups = {
        key: lookup.select(key)
        for key, lookup in lookups.items()
        if key not in missing_keys
    }
    filtered = join_lookup_tables(
        df.dropna(subset=list(lookups)), missing_keys, spread_by, how="left_anti"
    )
    return join_lookup_tables(filtered, small_lookups, spread_by, how="left_semi")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows matching ``keys_df`` on its columns (null-safe), plus some false positives, without shuffling ``df``.

    The Bloom filter is always small enough to broadcast, even when ``keys_df`` is not.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 24), {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    bloom_filter = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask})").alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
        "left_semi",
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to the much smaller ``keys_df`` on its columns, applying a Bloom filter first to reduce the shuffle."""
    return (
        apply_bloom_filter(df, keys_df)
        .join(keys_df.distinct(), keys_df.columns, "left_semi")
        .select(df.columns)
    )

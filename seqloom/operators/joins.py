"""Skew-tolerant joins between a large DataFrame and a smaller table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

BROADCAST_ROW_THRESHOLD = 500_000

# Salting replicates the lookup table, so cap both the salt count and the replicated row count.
SALTS, SALTED_ROWS = 64, 16_000_000

# Bloom filter sizing: several keys share a 64-bit word, and each sets a few bits in it. The filter
# is broadcast in blocks of words, up to 64 MB. Past that, more keys only add false positives.
KEYS_PER_WORD = 6
BITS_PER_KEY = 4
BLOCK_WORDS = 256
MAX_BLOCKS = 32_768

# Maximum number of keys to broadcast directly instead of building a Bloom filter.
BROADCAST_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROW_THRESHOLD,
) -> DataFrame:
    """Inner- or left-join a batch or streaming DataFrame to a narrow lookup table.

    The lookup is counted and broadcast if it has at most ``broadcast_rows`` rows. Otherwise, a
    salted sort-merge join spreads hot keys across tasks. Larger lookups use fewer salts, and
    Spark's adaptive skew join splits any partitions that remain too large.
    """
    lookup_count = lookup_df.count()
    if lookup_count <= broadcast_rows:
        return df.join(broadcast(lookup_df), key, how)
    n_salts = max(1, min(SALTS, SALTED_ROWS // lookup_count))
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join ``df`` to ``keys``, using a Bloom filter to reduce the shuffle for large key sets.

    Only rows that pass the filter are shuffled and joined, at the cost of scanning ``df`` twice.
    ``key_count`` may be approximate. Join keys must have the same names and types on both sides.
    """
    if key_count <= BROADCAST_KEYS:
        return df.join(broadcast(keys), keys.columns, "anti").select(*df.columns)
    n_blocks = min(MAX_BLOCKS, -(-key_count // (KEYS_PER_WORD * BLOCK_WORDS)))
    bloom_df = broadcast(_build_bloom_filter(keys, n_blocks))
    probed_df = _with_bloom_bits(df, keys.columns, n_blocks).join(bloom_df, "_block")
    might_match = expr("(_words[_word] & _bits) = _bits")
    unmatched_df, candidates_df = (
        probed_df.where(cond).select(*df.columns)
        for cond in (~might_match, might_match)
    )
    # Use a left join: Spark would push an anti-join below the Bloom filter and shuffle every row.
    flagged_keys_df = keys.withColumn("_listed", lit(True)).hint("merge")
    false_positives_df = candidates_df.join(
        flagged_keys_df, keys.columns, "left"
    ).where("_listed IS NULL")
    return unmatched_df.union(false_positives_df.select(*df.columns))


def _with_bloom_bits(df: DataFrame, key: list[str], n_blocks: int) -> DataFrame:
    """Add the Bloom filter ``_block`` index, ``_word`` index and ``_bits`` mask for each row's key.

    ``_block`` is made non-nullable so that joining on it does not rehash each key for a null check.
    """
    bit_masks = (
        f"shiftleft(1L, int((_hash >>> {6 * n}) & 63))" for n in range(BITS_PER_KEY)
    )
    word_index = f"(_hash >>> {6 * BITS_PER_KEY})"
    return df.withColumn("_hash", xxhash64(*key)).selectExpr(
        "*",
        f"coalesce(({word_index} DIV {BLOCK_WORDS}) % {n_blocks}, 0) AS _block",
        f"int({word_index} % {BLOCK_WORDS}) AS _word",
        f"{' | '.join(bit_masks)} AS _bits",
    )


def _build_bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter with one ``_words`` array per ``_block``, including all-zero words."""
    zeros_df = keys.sparkSession.range(n_blocks * BLOCK_WORDS).selectExpr(
        f"id DIV {BLOCK_WORDS} AS _block",
        f"int(id % {BLOCK_WORDS}) AS _word",
        "0L AS _bits",
    )
    masks_df = zeros_df.union(
        _with_bloom_bits(keys, keys.columns, n_blocks).select(*zeros_df.columns)
    )
    words = masks_df.repartition("_block").groupBy("_block", "_word")
    words = words.agg(bit_or("_bits").alias("_bits"))
    sorted_words = sort_array(collect_list(struct("_word", "_bits")))
    return words.groupBy("_block").agg(sorted_words["_bits"].alias("_words"))

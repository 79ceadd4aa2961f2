"""Skew-tolerant joins for data where one hot key, such as the walk-in patient account, may dominate one side."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    last,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from wardlake.operators.shaping import repartition_for_fanout
from wardlake.storage.scratch import materialize

# Maximum measured size of a join side that is broadcast explicitly.
BROADCAST_BYTES = 32 * 1024 * 1024
# Maximum rows per key that one task joins from each side.
TILE_ROWS = 1_000

_BYTES_PER_KEY_HASH = 16
# Above this many keys, a Bloom filter is faster to build and broadcast than a table of key hashes.
_MAX_IN_LIST_KEYS = 20_000
# Each key sets one bit in every 64-bit word of its block. At 32 keys per block, the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK = 80
_KEYS_PER_BLOCK = 32
# Above this many keys, a block is saturated and matches most keys.
_MAX_KEYS_PER_BLOCK = 160

Split = tuple[DataFrame, DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for that join alone.
    Plain equality would reuse the partitioning of an adjacent aggregation and leave the hot key in one task;
    null-safe equality (``<=>``) avoids this. Null keys still do not match unless ``match_nulls`` is set.
    Consecutive lookups on the same keys do share a shuffle, so join their lookup tables first instead.
    """
    if not match_nulls:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    table = table.withColumnsRenamed(aliases)
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table, join_condition, how).drop(*aliases.values())


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides. Both inputs are scanned several times.

    AQE detects skew from a task's input size, so it misses keys that fan out in the join. This splits both
    sides of each key into salt buckets and joins each pair of buckets independently.
    """

    def count_salt_buckets(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy(*keys).agg(ceil(count("*") / TILE_ROWS).alias(output_col))

    def salt_and_replicate(rows: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        salted_df = lookup(rows, bucket_counts_df, keys, "inner").withColumn(
            salt_col, pmod(xxhash64(*rows.columns), salt_col)
        )
        return repartition_for_fanout(
            salted_df.withColumn(
                other_col, explode(sequence(lit(0), col(other_col) - 1))
            ),
            *salted_keys,
        )

    bucket_counts_df = count_salt_buckets(left, "_left").join(
        count_salt_buckets(right, "_right"), list(keys)
    )
    salted_keys = [*keys, "_left", "_right"]
    joined_df = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left").hint("merge"), salted_keys
    )
    return joined_df.drop("_left", "_right")


def build_key_prefilter(
    hashes_df: DataFrame, keys: Sequence[str], key_count: int
) -> Callable[[DataFrame], Split]:
    """Return a function that splits rows into candidate matches and definite non-matches without a shuffle.

    ``hashes_df`` has ``key_count`` rows and one column, the ``xxhash64`` of the target ``keys``. Small sets are
    broadcast directly, large ones as a Bloom filter of at most ``BROADCAST_BYTES``. The false positive rate grows
    as the filter fills; above about 67 million keys, no filter is built and every row is a candidate.
    """
    hashes_df = hashes_df.toDF("_wanted")
    key_hash_sql = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    num_blocks = min(
        key_count // _KEYS_PER_BLOCK + 1, BROADCAST_BYTES // _BYTES_PER_BLOCK
    )
    if key_count <= min(_MAX_IN_LIST_KEYS, BROADCAST_BYTES // _BYTES_PER_KEY_HASH):
        filter_df, join_condition = hashes_df, expr(f"{key_hash_sql} = _wanted")
    elif key_count <= num_blocks * _MAX_KEYS_PER_BLOCK:
        filter_df, join_condition = _build_bloom_filter(
            hashes_df, num_blocks, key_hash_sql
        )
    else:
        return lambda rows: (rows, rows.limit(0))
    filter_df = broadcast(filter_df)
    return lambda rows: (
        rows.join(filter_df, join_condition, "left_semi"),
        rows.join(filter_df, join_condition, "left_anti"),
    )


class KeySet:
    """A materialized set of distinct non-null ``keys``, used to filter tables too wide to shuffle in full."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._members = materialize(rows.select(*keys).dropna().distinct())
        self._sieve = build_key_prefilter(
            self._members.select(xxhash64(*keys)), keys, self._members.count()
        )

    def sift(self, rows: DataFrame) -> Split:
        """Split rows into candidate matches and definite non-matches without a shuffle."""
        return self._sieve(rows)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set. Only candidate matches are shuffled."""
        return lookup(self.sift(rows)[0], self._members, self._keys, "left_semi")

    def split(self, rows: DataFrame) -> Split:
        """Split rows into exact matches and non-matches.

        The prefilter's few false positives are identified first, using only the key columns. Full rows are
        then joined to those keys, which Spark can broadcast even when the set itself is far too large.
        """
        candidates_df, unmatched_df = self.sift(rows)
        false_positives_df = materialize(
            lookup(
                candidates_df.select(*self._keys),
                self._members,
                self._keys,
                "left_anti",
            ).distinct()
        )
        join_false_positives = partial(
            lookup, candidates_df, false_positives_df, self._keys, match_nulls=True
        )
        return join_false_positives("left_anti"), unmatched_df.unionByName(
            join_false_positives("left_semi")
        )


def split_by_incoming_keys(
    stored: DataFrame, incoming_df: DataFrame, keys: Sequence[str], incoming_count: int
) -> Split:
    """Split a table into rows that may share a key with ``incoming_df`` and rows that definitely do not.

    A merge only needs to shuffle the former. Uses ``build_key_prefilter``, sized for ``incoming_count`` rows.
    """
    return build_key_prefilter(
        incoming_df.select(xxhash64(*keys)), keys, incoming_count
    )(stored)


def find_duplicate_key_hashes(
    rows: DataFrame, keys: Sequence[str], threshold: int = 1
) -> DataFrame:
    """Return the materialized ``_hash`` and ``count`` of each key with more than ``threshold`` rows.

    Hashes are cheaper to count than keys. Keys with colliding hashes are counted together.
    """
    counts_df = rows.groupBy(xxhash64(*keys).alias("_hash")).count()
    return materialize(counts_df.filter(col("count") > threshold))


def split_by_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> Split:
    """Split rows into possible duplicates and rows with a definitely unique key. Only hashes are shuffled."""
    duplicate_hashes_df = find_duplicate_key_hashes(rows, keys).select("_hash")
    return build_key_prefilter(duplicate_hashes_df, keys, duplicate_hashes_df.count())(
        rows
    )


def as_of_join(
    rows: DataFrame, versions_df: DataFrame, keys: Sequence[str], on: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key that starts on or before the row's date.

    ``versions_df`` has one row per key and ``since`` date. Rows with no matching version get nulls. The window
    runs over each key's distinct dates rather than its rows, so its size is bounded by the date range.
    """
    version_cols = [name for name in versions_df.columns if name not in keys]
    version_starts_df = versions_df.select(
        *keys, col(since).alias(on), struct(*version_cols).alias("_version")
    ).dropna()
    lookup_dates_df = (
        rows.select(*keys, on).dropna().distinct().withColumn("_asked", lit(True))
    )
    as_of_window = Window.partitionBy(*keys).orderBy(on, asc_nulls_first("_asked"))
    effective_versions_df = (
        version_starts_df.unionByName(lookup_dates_df, allowMissingColumns=True)
        .withColumn("_version", last("_version", ignorenulls=True).over(as_of_window))
        .filter(col("_asked") & col("_version").isNotNull())
    )
    return lookup(rows, effective_versions_df, [*keys, on]).select(
        *rows.columns, "_version.*"
    )


def within_days_join(
    rows: DataFrame,
    starts_df: DataFrame,
    keys: Sequence[str],
    on: str,
    since: str,
    days: int,
) -> DataFrame:
    """Range join each row to the ``starts_df`` rows with the same key dated 0 to ``days`` days before it.

    ``starts_df`` has one row per key and ``since`` date. Dates are binned and the bin is added to the join
    key, so each row is compared with at most two bins of start dates, however many its key has.
    """

    def date_bin(date_col: str, offset: int = 0) -> Column:
        return floor((unix_date(date_col) + offset) / (days + 1))

    binned_starts_df = starts_df.withColumn(
        "_period", explode(sequence(date_bin(since), date_bin(since, days)))
    )
    candidates_df = lookup(
        rows.withColumn("_period", date_bin(on)),
        binned_starts_df,
        [*keys, "_period"],
        "inner",
    )
    return candidates_df.filter(datediff(on, since).between(0, days)).drop("_period")


def _build_bloom_filter(
    hashes_df: DataFrame, num_blocks: int, key_hash_sql: str
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter with one row per block, and the join condition that probes it with ``key_hash_sql``."""

    def build_bit_masks(hash_sql: str) -> dict[str, str]:
        positions = [
            f"int(shiftright({hash_sql}, {58 - 6 * word}) & 63)"
            for word in range(_WORDS_PER_BLOCK)
        ]
        return {
            f"_word_{word}": f"shiftleft(1L, {position})"
            for word, position in enumerate(positions)
        }

    word_aggs = [
        bit_or(expr(mask)).alias(word)
        for word, mask in build_bit_masks("_wanted").items()
    ]
    filter_df = materialize(
        hashes_df.groupBy(pmod("_wanted", lit(num_blocks)).alias("_block")).agg(
            *word_aggs
        )
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0"
        for word, mask in build_bit_masks(key_hash_sql).items()
    )
    return filter_df, expr(
        f"pmod({key_hash_sql}, {num_blocks}) = _block AND {all_bits_set}"
    )

"""Corpus-wide removal of near-duplicate lines, using an exact set-similarity join.

Each line is treated as a set of words, ordered rarest first. Similar lines must share one of their first few words
(prefix filter), have similar sizes (length filter) and have enough words left after the shared one (positional
filter); see Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Parity bitmaps of the words
give a further bound on the set difference (Sandes et al., "Bitmap Filter", 2020). The filters produce no false
negatives, and candidates that pass all of them are verified against the actual words.

One earlier match is enough to remove a line, so duplicate groups are never expanded into all pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    contains,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.functions.logic import any_of
from wardlake.llm.corpus import join_results, store, text_key
from wardlake.operators.joins import BROADCAST_BYTES, lookup, split_by_duplicate_keys

# Number of hash slots for word counts. Any fixed word order gives the same result; rarest first is only faster.
_FREQUENCY_SLOTS = 1 << 19
# Bitmaps saturate on long lines, so the prefix length and required prefix overlap grow by one per this many words.
_WORDS_PER_PREFIX_EXTENSION = 128
# Lines with more words than this get a second bitmap, covering half of their words.
_WORDS_PER_BITMAP = 64
# A prefix word shared by more lines than this is treated as a hot key.
_HOT_KEY_THRESHOLD = 8
# Estimated broadcast size of the bitmap row for one block of 512 lines.
_BYTES_PER_BLOCK = 96
# Hashes rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_LINE_KEY = ["doc_id", "text_key", "line"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line of ``text`` that is similar to an earlier line, preserving all rows and columns of ``docs``.

    Lines are split on line feeds and words on ASCII whitespace, and words are compared exactly. Two lines are similar
    if the Jaccard similarity of their word sets is at least ``threshold``. Lines are ordered by ``doc_id`` and then by
    position. Matching runs against the input, so a removed line still causes later matches to be removed.

    Lines without words are kept, null text stays null, and a text with all lines removed becomes empty. Long lines are
    never truncated. Rows with a null id are excluded from matching. Duplicate rows count as one document and get the
    same output text; different texts with the same id are ordered by their hash.
    """
    joined_df, result_col = join_results(docs, _find_lines_to_remove(docs, threshold))
    return joined_df.withColumn("text", _drop_lines(col(result_col)["lines"])).drop(
        result_col
    )


def report_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Report the changes that ``remove_similar_lines`` makes to each row.

    The columns are ``doc_id``, ``n_removed``, ``removed_lines`` (zero-based) and the deduplicated ``text``.
    """
    joined_df, result_col = join_results(
        docs.select("doc_id", "text"), _find_lines_to_remove(docs, threshold)
    )
    removed_lines = col(result_col)["lines"]
    return joined_df.select(
        "doc_id",
        coalesce(array_size(removed_lines), lit(0)).alias("n_removed"),
        coalesce(removed_lines, array()).alias("removed_lines"),
        _drop_lines(removed_lines).alias("text"),
    )


@dataclass(frozen=True)
class _JaccardFilters:
    """Filters for a Jaccard threshold of ``above / below``, in integer arithmetic so that boundary cases are exact."""

    above: int
    below: int

    def prefix_length(self, size: Column) -> Column:
        return (
            floor(size.cast("long") * (self.below - self.above) / self.below)
            + 1
            + _prefix_extension(size)
        ).cast("int")

    def size_classes(self, size: Column, max_overlap: Column) -> Column:
        """Return the log2 size classes from a set's own class up to that of its largest possible match."""
        length_bound = size.cast("long") * self.below
        position_bound = (
            max_overlap.cast("long") * (self.above + self.below)
            - size.cast("long") * self.above
        )
        max_size = greatest(
            size, floor(least(length_bound, position_bound) / self.above)
        )
        return sequence(floor(log2(size + 0.5)), floor(log2(max_size + 0.5)))

    def may_match(self) -> Column:
        """Build the join condition between prefix entries ``a`` and ``b``, with the most selective predicate first."""
        total_size = col("a.size").cast("long") + col("b.size")
        min_size = least("a.size", "b.size").cast("long")
        max_size = greatest("a.size", "b.size").cast("long")
        full_xor = "a.bits ^ b.bits"
        half_xor = "coalesce(a.half_bits ^ b.half_bits, 0)"

        def passes_bitmap_filter(distance_sql: str) -> Column:
            return expr(distance_sql) * (self.above + self.below) <= total_size * (
                self.below - self.above
            )

        return (
            (col("a.word") == col("b.word"))
            & passes_bitmap_filter(f"bit_count({full_xor})")
            & (min_size * self.below >= max_size * self.above)
            & self.enough(least("a.reach", "b.reach"), total_size)
            & passes_bitmap_filter(
                f"bit_count({half_xor}) + bit_count({full_xor} ^ {half_xor})"
            )
        )

    def enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with ``overlap`` words in common meet the similarity threshold."""
        return (
            overlap.cast("long") * (self.above + self.below) >= total_size * self.above
        )


def _find_lines_to_remove(docs: DataFrame, threshold: float) -> DataFrame:
    """Return the line numbers to remove, as ``lines``, for each affected ``doc_id`` and ``text_key``."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be from 0.01 to 1")
    filters = _JaccardFilters(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    docs = docs.select("doc_id", "text")
    signatures_df = _materialize_signatures(docs.dropna(), filters)

    # Deduplicate identical word sets so that only the first occurrence enters the similarity join.
    duplicates_df = store(_find_exact_duplicates(signatures_df), _NO_DICTIONARY_OPTIONS)
    entries_df = store(
        _find_candidate_entries(_exclude_lines(signatures_df, duplicates_df), filters),
        _NO_DICTIONARY_OPTIONS,
    )

    # The remaining steps share a query plan with the text rewrite, so the texts are shuffled only once.
    contents_df = _fetch_line_contents(docs, entries_df)
    matches_df = _find_near_duplicate_lines(
        entries_df.withColumn("place", struct(*_LINE_KEY)).drop(*_LINE_KEY),
        contents_df,
        filters,
    )
    return _group_lines_by_document(
        duplicates_df.filter("later")
        .select(_LINE_KEY)
        .union(matches_df.select("place.*"))
    )


def _materialize_signatures(docs: DataFrame, filters: _JaccardFilters) -> DataFrame:
    """Compute and store the signature of every line that contains words.

    Word frequencies must be counted before any line's words can be sorted. Tokenization costs more than either step,
    so it runs once and the hashes are persisted to executor disk in between. Spark recomputes any lost partitions.
    """
    hashed_df = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        return store(
            _build_signatures(hashed_df.filter(F.size("hashes") > 0), filters),
            _NO_DICTIONARY_OPTIONS,
        )
    finally:
        hashed_df.unpersist(blocking=True)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's key and the ``hashes`` of its distinct words."""
    keyed_df = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        _normalize_whitespace(col("text")).alias("text"),
    )
    lines_df = keyed_df.select(
        "doc_id", "text_key", posexplode(_split_lines()).alias("line", "content")
    )
    hashes = transform(split("content", " "), lambda word: xxhash64(word))
    return lines_df.select(
        *_LINE_KEY, array_except(hashes, array(xxhash64(lit("")))).alias("hashes")
    )


def _build_signatures(hashed_df: DataFrame, filters: _JaccardFilters) -> DataFrame:
    """Return each line's key, a unique ``serial``, and its word set's ``size``, ``digest``, bitmaps and ``prefix``."""
    # As a single string, the lookup table is sent to Spark in one call and parsed once during plan optimisation.
    frequency_levels = split(
        lit(",".join(map(str, _compute_frequency_levels(hashed_df)))), ","
    ).cast("array<long>")

    def encode_token(word_hash: Column) -> Column:
        """Encode a word hash as an integer token that sorts rare words first."""
        level = coalesce(
            frequency_levels[word_hash.bitwiseAND(_FREQUENCY_SLOTS - 1)], lit(0)
        )
        return shiftleft(level, 56).bitwiseOR(shiftrightunsigned(word_hash, 8))

    tokens = sort_array(transform("hashes", encode_token))
    size = col("size")
    return hashed_df.select(
        *_LINE_KEY, F.size("hashes").alias("size"), tokens.alias("tokens")
    ).select(
        *_LINE_KEY,
        monotonically_increasing_id().alias("serial"),
        size,
        xxhash64("tokens").alias("digest"),
        _parity_bitmap(one_in=1).alias("bits"),
        when(size > _WORDS_PER_BITMAP, _parity_bitmap(one_in=2)).alias("half_bits"),
        F.slice("tokens", 1, filters.prefix_length(size)).alias("prefix"),
    )


def _compute_frequency_levels(hashed_df: DataFrame) -> list[int]:
    """Return a log-scaled level from 0 to 127 for each hash slot, based on how many lines contain its words.

    Eight slots are packed into each row, which keeps a task's counts small enough to fit in the CPU cache.
    """
    slots_df = hashed_df.select(explode("hashes")).select(
        col("col").bitwiseAND(_FREQUENCY_SLOTS - 1).alias("slot")
    )
    slot_counts = [count_if(col("slot").bitwiseAND(7) == offset) for offset in range(8)]
    row_levels = array(
        *(least(floor(log2(count + 1) * 3), lit(127)) for count in slot_counts)
    )
    levels = [0] * _FREQUENCY_SLOTS
    for row_index, values in (
        slots_df.groupBy(shiftright("slot", 3)).agg(row_levels).collect()
    ):
        levels[8 * row_index : 8 * row_index + 8] = values
    return levels


def _find_exact_duplicates(signatures_df: DataFrame) -> DataFrame:
    """Return the ``serial`` and key of all but the first line with each word set, without reading ``prefix``.

    ``later`` is true unless the duplicate is that same first line, coming from a duplicate input row.
    """
    repeated_df, _ = split_by_duplicate_keys(
        signatures_df.select("digest", "bits", "serial", *_LINE_KEY), ["digest"]
    )
    first_line = F.min(struct(*_LINE_KEY, "serial", "bits")).alias("first")
    first_lines_df = store(
        repeated_df.groupBy("digest").agg(first_line).select("digest", "first.*"),
        _NO_DICTIONARY_OPTIONS,
    )
    # An equality predicate would make the bitmap a second join key, and Spark sorts much faster on one numeric key.
    is_duplicate = "(a.bits ^ b.bits) = 0 AND a.serial != b.serial"
    duplicates_df = (
        repeated_df.alias("a")
        .join(first_lines_df.alias("b"), "digest")
        .filter(is_duplicate)
    )
    duplicate_key, first_key = (
        [f"{side}.{name}" for name in _LINE_KEY] for side in "ab"
    )
    return duplicates_df.select(
        "a.serial",
        *duplicate_key,
        (struct(*duplicate_key) > struct(*first_key)).alias("later"),
    )


def _exclude_lines(lines_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``serial``. Serials form long consecutive runs, so the excluded ones are encoded as a bitmap."""
    block_id = shiftright("serial", 9)
    bit_masks = {
        f"marks_{part}": expr(
            f"if((shiftright(serial, 6) & 7) = {part}, shiftleft(1L, int(serial & 63)), 0L)"
        )
        for part in range(8)
    }
    bitmap_df = excluded_df.groupBy(block_id.alias("block")).agg(
        *(bit_or(mask).alias(name) for name, mask in bit_masks.items())
    )
    bitmap_df = store(bitmap_df, _NO_DICTIONARY_OPTIONS)
    if bitmap_df.count() * _BYTES_PER_BLOCK <= BROADCAST_BYTES:
        bitmap_df = broadcast(bitmap_df)
    is_excluded = any_of(
        mask.bitwiseAND(col(name)) != 0 for name, mask in bit_masks.items()
    )
    return lines_df.join(
        bitmap_df, (block_id == col("block")) & is_excluded, "left_anti"
    )


def _find_candidate_entries(
    signatures_df: DataFrame, filters: _JaccardFilters
) -> DataFrame:
    """Return one row per line and prefix ``word`` for which some other line passes all filters.

    ``reach`` is an upper bound on the overlap starting at that word. The semi-join stops at the first match and emits
    no pairs, so later stages process only the few remaining entries. Only those are joined back to their line keys.

    ``word`` also encodes a size class. Two sets join in the larger one's class, so very different sizes never join.
    """
    entries_df = signatures_df.select(
        "serial",
        "size",
        "bits",
        "half_bits",
        posexplode("prefix").alias("position", "word"),
    )
    entries_df = entries_df.withColumn(
        "reach", col("size") - col("position") + _prefix_extension(col("size"))
    ).drop("position")
    entries_df = entries_df.withColumn(
        "size_class", explode_outer(filters.size_classes(col("size"), col("reach")))
    )
    entries_df = entries_df.withColumn("word", F.hash("word", "size_class")).drop(
        "size_class"
    )
    is_other_line = col("a.serial") != col("b.serial")
    candidates_df = entries_df.alias("a").join(
        entries_df.alias("b"), filters.may_match() & is_other_line, "left_semi"
    )
    return candidates_df.join(
        signatures_df.select("serial", *_LINE_KEY), "serial"
    ).drop("serial")


def _fetch_line_contents(docs: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the ``place`` (line key) and ``content`` of each line that has a candidate entry."""
    joined_df, result_col = join_results(
        docs, _group_lines_by_document(entries_df), "inner"
    )
    line_numbers = col(result_col)["lines"]
    numbered_lines = arrays_zip(
        line_numbers.alias("line"),
        _select_lines(lambda _: line_numbers).alias("content"),
    )
    lines_df = joined_df.select(
        f"{result_col}.doc_id", f"{result_col}.text_key", inline(numbered_lines)
    )
    return lines_df.select(
        struct(*_LINE_KEY).alias("place"),
        _normalize_whitespace(col("content")).alias("content"),
    )


def _find_near_duplicate_lines(
    entries_df: DataFrame, contents_df: DataFrame, filters: _JaccardFilters
) -> DataFrame:
    """Return the ``place`` (line key) of each line that is similar to an earlier one, possibly more than once.

    Lines that share a hot key are first compared only with the earliest line for that key, which resolves most of a
    large near-duplicate cluster. The remaining lines are then joined against all earlier lines.
    """

    def find_matches(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
        joined_df = later_df.alias("a").join(
            earlier_df.alias("b"),
            filters.may_match() & (col("b.place") < col("a.place")),
        )
        total_size = (col("a.size").cast("long") + col("b.size")).alias("total")
        extension = _prefix_extension(least("a.size", "b.size")).alias("extra")
        pairs_df = (
            joined_df.groupBy(
                "a.place", col("b.place").alias("other"), total_size, extension
            )
            .count()
            .filter("count > extra")
        )
        pairs_df = lookup(pairs_df, contents_df, ["place"], "inner")
        pairs_df = lookup(
            pairs_df, contents_df.toDF("other", "other_content"), ["other"], "inner"
        )
        shared_words = array_remove(
            array_intersect(split("content", " "), split("other_content", " ")), ""
        )
        return pairs_df.filter(
            filters.enough(F.size(shared_words), col("total"))
        ).select("place")

    first_entry = F.min(
        struct("place", *entries_df.drop("place", "word").columns)
    ).alias("entry")
    hot_keys_df = (
        entries_df.groupBy("word")
        .agg(first_entry, F.count("*").alias("lines"))
        .filter(col("lines") > _HOT_KEY_THRESHOLD)
    )
    earliest_df = store(hot_keys_df.select("word", "entry.*"))
    if earliest_df.isEmpty():
        return find_matches(entries_df, entries_df)
    hot_matches_df = find_matches(entries_df, earliest_df).distinct()
    return hot_matches_df.union(
        find_matches(entries_df.join(hot_matches_df, "place", "left_anti"), entries_df)
    )


def _group_lines_by_document(line_keys_df: DataFrame) -> DataFrame:
    """Collect each document's line numbers into a sorted ``lines`` array, for joining back to the documents."""
    return line_keys_df.groupBy("doc_id", "text_key").agg(
        sort_array(collect_set("line")).alias("lines")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces, so that splitting into words needs no regex."""
    whitespace = "\t\v\f\r"
    # Spark searches binary values several times faster than strings.
    needs_replacement = any_of(
        contains(text.cast("binary"), lit(char.encode())) for char in whitespace
    )
    return when(
        needs_replacement, regexp_replace(text, f"[{whitespace}]", " ")
    ).otherwise(text)


def _parity_bitmap(one_in: int) -> Column:
    """Build a 64-bit XOR bitmap over a ``1 / one_in`` sample of ``tokens``. ``one_in`` must be a power of two.

    Spark interprets higher-order functions, so looking up each token's bit mask is faster than computing it.
    """
    masks = ["0L"] * (64 * (one_in - 1)) + [
        f"shiftleft(1L, {shift})" for shift in range(64)
    ]
    mask_sql = f"array({', '.join(masks)})[token & {len(masks) - 1}]"
    return expr(f"aggregate(tokens, 0L, (bits, token) -> bits ^ {mask_sql})")


def _prefix_extension(size: Column) -> Column:
    return floor(size / _WORDS_PER_PREFIX_EXTENSION).cast("int")


def _select_lines(get_indices: Callable[[Column], Column]) -> Column:
    """Select lines of ``text``, splitting it only once. ``get_indices`` maps the line count to the line numbers."""

    def select_by_index(lines: Column) -> Column:
        return transform(get_indices(F.size(lines)), lambda index: lines[index])

    return transform(array(_split_lines()), select_by_index)[0]


def _drop_lines(line_numbers: Column) -> Column:
    remaining_lines = _select_lines(
        lambda num_lines: array_except(sequence(lit(0), num_lines - 1), line_numbers)
    )
    return when(line_numbers.isNull(), col("text")).otherwise(
        array_join(remaining_lines, "\n")
    )

"""An exact edit-distance join that avoids comparing all pairs.

Each text is split into segments. Since k edits affect at most k segments, a similar text contains the rest unchanged
and only slightly shifted. Texts are joined on signatures of those segments, and only the resulting candidate pairs are
compared. This extends the partition scheme of Li et al., "PASS-JOIN", 2011, to any number of segments.
"""

import json
from collections.abc import Callable
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    length,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from wardlake.operators.joins import lookup
from wardlake.operators.shaping import repartition_for_fanout
from wardlake.storage.scratch import materialize

# Blocks with more distinct texts than this use more segments, which gives more signatures but makes them far
# more selective. Both settings find every matching pair.
HOT_BLOCK_TEXT_THRESHOLD = 2_000
_SIGNATURE_SEGMENTS = 1
_HOT_BLOCK_SIGNATURE_SEGMENTS = 4

# The edited text's change in length, and each segment's shift within it (None if the segment is excluded).
_Layout = tuple[int, tuple[int | None, ...]]


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    hot_block_threshold: int = HOT_BLOCK_TEXT_THRESHOLD,
) -> DataFrame:
    """Return distinct ``block, left_text, right_text, distance`` rows with an edit distance of at most ``max_edits``.

    Both inputs have ``block`` and ``text`` columns; only texts with the same blocking key are paired. An edit
    inserts, deletes or replaces one code point.
    """
    left, right = (
        df.select("block", "text").dropna().distinct() for df in (left, right)
    )
    hot_blocks_df = materialize(
        right.groupBy("block")
        .agg((count("*") > hot_block_threshold).alias("crowded"))
        .filter("crowded")
    )

    probe_df = _compute_signatures(
        repartition_for_fanout(lookup(left, hot_blocks_df, ["block"]), "text", "block"),
        _edited_layouts,
        max_edits,
    )
    index_df = _compute_signatures(
        repartition_for_fanout(
            lookup(right, hot_blocks_df, ["block"]), "text", "block"
        ),
        _unedited_layouts,
        max_edits,
    )
    # Force a sort-merge join: Spark's size estimates ignore the fan-out into signatures and could trigger a broadcast.
    candidates_df = lookup(
        probe_df.withColumnRenamed("text", "left_text"),
        index_df.withColumnRenamed("text", "right_text").hint("merge"),
        ["signature", "block"],
        "inner",
    )
    distance = levenshtein("left_text", "right_text", max_edits).alias("distance")
    return (
        candidates_df.select("block", "left_text", "right_text", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )


def _unedited_layouts(segments: int, max_edits: int) -> list[_Layout]:
    """Return one layout for each way to exclude ``max_edits`` segments."""
    return [
        (0, tuple(None if segment in excluded else 0 for segment in range(segments)))
        for excluded in combinations(range(segments), max_edits)
    ]


def _edited_layouts(segments: int, max_edits: int) -> list[_Layout]:
    """Return the distinct layouts of unedited segments for every distribution of edits across segments."""
    layouts = []
    for edits in combinations_with_replacement(
        product(range(segments), (-1, 0, 1)), max_edits
    ):
        edited_segments = {segment for segment, _ in edits}
        excluded = sorted(
            range(segments), key=lambda segment: segment not in edited_segments
        )[:max_edits]
        shifts = tuple(
            (
                None
                if segment in excluded
                else sum(
                    delta for edited_segment, delta in edits if edited_segment < segment
                )
            )
            for segment in range(segments)
        )
        layouts.append((sum(delta for _, delta in edits), shifts))
    return list(dict.fromkeys(layouts))


def _compute_signatures(
    texts_df: DataFrame,
    layout_func: Callable[[int, int], list[_Layout]],
    max_edits: int,
) -> DataFrame:
    """Compute one ``signature`` per text and layout by hashing the original length and the retained segments."""

    def build_layouts_literal(num_retained: int) -> Column:
        rows = [
            {"growth": delta, "shifts": shifts}
            for delta, shifts in layout_func(max_edits + num_retained, max_edits)
        ]
        return from_json(
            lit(json.dumps(rows)), "array<struct<growth: int, shifts: array<int>>>"
        )

    def extract_segment(index: int) -> Column:
        start, end = f"cut_{index}", f"cut_{index + 1}"
        return expr(
            f"coalesce(substring(text, {start} + get(shifts, {index}) + 1, {end} - {start}), '')"
        )

    layouts = when(
        col("crowded"), build_layouts_literal(_HOT_BLOCK_SIGNATURE_SEGMENTS)
    ).otherwise(build_layouts_literal(_SIGNATURE_SEGMENTS))
    max_segments = max_edits + _HOT_BLOCK_SIGNATURE_SEGMENTS
    boundary_exprs = [
        f"int({index} * original_length div size(shifts)) AS cut_{index}"
        for index in range(max_segments + 1)
    ]
    signature = xxhash64("original_length", *map(extract_segment, range(max_segments)))
    return (
        texts_df.select("block", "text", inline(layouts))
        .withColumn("original_length", length("text") - col("growth"))
        .selectExpr("*", *boundary_exprs)
        .select("block", "text", signature.alias("signature"))
    )

"""Test the generic operators against brute-force references, using data with skewed keys and nulls."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import explode, expr

from tests.comparing import assert_same_rows
from wardlake.operators.baskets import find_frequent_pairs
from wardlake.operators.graph import connected_components, page_rank, build_star_edges
from wardlake.operators.hierarchy import (
    find_chain_roots,
    transitive_closure,
    find_path_ends,
)
from wardlake.operators.joins import (
    as_of_join,
    lookup,
    split_by_incoming_keys,
    within_days_join,
)
from wardlake.operators.ranking import max_row_per_group
from wardlake.operators.running import with_previous_row, with_running_total
from wardlake.operators.shaping import fingerprint, net_changes, replicate_rows
from wardlake.operators.similarity import find_similar_texts

KEYS = ["hot", "hot", "hot", "a", "b", None]


@pytest.fixture
def chance():
    return random.Random(5)


def random_date(rng):
    return (
        None
        if rng.random() < 0.05
        else date(1969, 11, 1) + timedelta(rng.randrange(150))
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[index + 1] + 1,
                    previous_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def shortest_distances(start, edges):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for child in {
            child for parent, child in edges if parent == node
        } - distances.keys():
            distances[child] = distances[node] + 1
            frontier.append(child)
    return distances


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([("a",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(lookup(df, lookup_df, ["key"]), [("a", 1), (None, None)])
    assert_same_rows(
        lookup(df, lookup_df, ["key"], match_nulls=True), [("a", 1), (None, 2)]
    )


def test_split_by_incoming_keys_splits_only_when_load_is_broadcastable(spark):
    stored_df = spark.range(10)
    incoming_df = spark.range(8, 12)
    assert [
        part.count()
        for part in split_by_incoming_keys(stored_df, incoming_df, ["id"], 4)
    ] == [2, 8]
    assert [
        part.count()
        for part in split_by_incoming_keys(stored_df, incoming_df, ["id"], 10**9)
    ] == [10, 0]


def test_max_row_per_group_orders_by_code_point_with_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", "", 1),
        ("b", "～", 2),
        ("b", "\U0001f600", None),
        (None, None, None),
    ]
    max_df = max_row_per_group(
        spark.createDataFrame(rows, "key string, x string, y int"), ["key"], ["x", "y"]
    )
    assert_same_rows(max_df, [rows[1], rows[3], rows[4]])


def test_as_of_join(spark, chance):
    rows = [(row_id, chance.choice(KEYS), random_date(chance)) for row_id in range(300)]
    starts = dict.fromkeys(
        (chance.choice(KEYS), random_date(chance)) for _ in range(25)
    )
    versions = [(*start, chance.choice([None, 1, 2])) for start in starts]

    def get_effective_version(key, day):
        candidates = [
            version[1:]
            for version in versions
            if key and day and version[0] == key and version[1]
        ]
        return max(
            (version for version in candidates if version[0] <= day),
            default=(None, None),
        )

    joined_df = as_of_join(
        spark.createDataFrame(rows, "number int, key string, day date"),
        spark.createDataFrame(versions, "key string, since date, value int"),
        ["key"],
        on="day",
        since="since",
    )
    assert_same_rows(
        joined_df, [(*row, *get_effective_version(*row[1:])) for row in rows]
    )


@pytest.mark.parametrize("days", [0, 30])
def test_within_days_join(spark, chance, days):
    rows = [(chance.choice(KEYS), random_date(chance)) for _ in range(200)]
    starts = list({(chance.choice(KEYS), random_date(chance)) for _ in range(80)})
    expected = [
        (key, day, since)
        for (key, day), (right_key, since) in product(rows, starts)
        if key
        and day
        and since
        and key == right_key
        and 0 <= (day - since).days <= days
    ]
    left_df = spark.createDataFrame(rows, "key string, day date")
    right_df = spark.createDataFrame(starts, "key string, since date")
    assert_same_rows(
        within_days_join(left_df, right_df, ["key"], "day", "since", days), expected
    )


def test_running_total_and_previous_row_carry_across_partitions(
    spark, configure, chance
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (chance.choice(KEYS), position, chance.randrange(-50, 50))
        for position in range(400)
    ]
    totals, previous_rows = [], []
    for key, position, value in rows:
        preceding = [row[1:] for row in rows[:position] if row[0] == key]
        totals.append(
            (key, position, value, value + sum(amount for _, amount in preceding))
        )
        previous_rows.append(
            (key, position, value, preceding[-1] if preceding else None)
        )

    df = spark.createDataFrame(
        chance.sample(rows, len(rows)), "key string, position int, value long"
    )
    assert_same_rows(
        with_running_total(df, ["key"], ["position"], "value", "total"), totals
    )
    assert_same_rows(
        with_running_total(
            df, ["key"], ["position"], "value", "total", expr("position div 7")
        ),
        totals,
    )
    assert_same_rows(
        with_previous_row(df, ["key"], ["position"], "previous"), previous_rows
    )


def test_net_changes_counts_duplicates_and_is_null_safe(spark):
    before_df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "value int")
    after_df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "value int")
    assert_same_rows(net_changes(before_df, after_df), [(1, -2), (3, 1)])


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint_rows(*rows):
        return fingerprint(spark.createDataFrame(list(rows), "a string, b string"))

    left, right = ("x", None), (None, "x")
    assert (
        fingerprint_rows(left, left, right)
        == fingerprint_rows(right, left, left)
        != fingerprint_rows(left, right, right)
    )


def test_replicate_rows_produces_exact_counts_across_chunks(spark):
    counts = [("none", 0), ("one", 1), ("many", 250_001)]
    replicated_df = replicate_rows(
        spark.createDataFrame(counts, "name string, copies long"), "copies"
    )
    assert_same_rows(replicated_df.groupBy("name").count(), counts[1:])


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs(spark, chance, min_baskets):
    baskets = [list(range(30)), list(range(25))]
    baskets += [
        sorted(chance.sample(range(30), chance.randrange(1, 5))) for _ in range(60)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    baskets_df = spark.createDataFrame(
        list(enumerate(baskets)), "id int, items array<int>"
    )
    items_df = baskets_df.select("id", explode("items").alias("item"))
    assert_same_rows(find_frequent_pairs(items_df, ["id"], min_baskets), expected)


@pytest.mark.parametrize(
    ("max_edits", "crowded_texts"), [(1, 10_000), (2, 10_000), (2, 60)]
)
def test_similar_texts_finds_every_pair(spark, chance, max_edits, crowded_texts):
    alphabet = "ab é\U0001f600"

    def add_typos(text):
        for _ in range(chance.randrange(4)):
            index = chance.randrange(len(text) + 1)
            text = (
                text[:index]
                + chance.choice(["", *alphabet])
                + text[index + chance.randrange(2) :]
            )
        return text

    left = {
        (chance.choice(KEYS), "".join(chance.choices(alphabet, k=chance.randrange(14))))
        for _ in range(200)
    }
    right = {(block, add_typos(text)) for block, text in sorted(left, key=str)}
    pairs = [
        (block, a, b)
        for (block, a), (right_block, b) in product(left, right)
        if block and block == right_block
    ]
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= max_edits
    ]
    input_dfs = [
        spark.createDataFrame(list(rows), "block string, text string")
        for rows in (left, right)
    ]
    assert_same_rows(find_similar_texts(*input_dfs, max_edits, crowded_texts), expected)


def test_connected_components_merges_blocks_with_shared_members(spark, chance):
    chain = chance.sample(range(200), 200)
    members = [
        (node, f"link {index}")
        for index, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    members += [(node, "crowd") for node in range(200, 300)] + [
        (300, None),
        (301, None),
        (302, "alone"),
    ]
    edges_df = build_star_edges(
        spark.createDataFrame(members, "node int, block string")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_page_rank(spark, chance):
    nodes = range(25)
    weights = Counter(
        (chance.randrange(15), chance.choice([0, 0, chance.randrange(22)]))
        for _ in range(70)
    )
    out_degree = Counter(source for source, _ in weights.elements())
    scores = [1 / len(nodes)] * len(nodes)
    for _ in range(8):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        contributions = [
            sum(scores[s] * weights[s, node] / out_degree[s] for s in out_degree)
            for node in nodes
        ]
        scores = [
            0.15 / len(nodes) + 0.85 * (contribution + dangling_share)
            for contribution in contributions
        ]

    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()],
        "source long, target long, weight long",
    )
    ranks_df = page_rank(
        spark.range(len(nodes)).toDF("node"), edges_df, iterations=8, damping=0.85
    )
    assert_same_rows(ranks_df, list(enumerate(scores)))


def test_find_path_ends_returns_one_row_per_path(spark):
    children = {f"deep {level}": [f"deep {level + 1}"] for level in range(14)}
    children |= {
        "root": ["a", "b", "deep 0"],
        "a": ["leaf", "leaf", "root"],
        "b": ["leaf", "c", None],
        "c": ["b"],
    }
    roots_df = spark.createDataFrame([("root",)], "node string")
    ends_df = find_path_ends(
        roots_df,
        spark.createDataFrame(
            list(children.items()), "node string, children array<string>"
        ),
    )
    assert_same_rows(
        ends_df,
        [
            ("leaf", "a"),
            ("leaf", "a"),
            ("leaf", "b"),
            ("c", "b"),
            ("deep 14", "deep 13"),
        ],
    )


def test_transitive_closure_returns_each_pair_once_with_shortest_distance(
    spark, chance
):
    edges = [*pairwise(range(20)), (19, 3), (5, 5), (2, 9), (2, 9)]
    edges += [(chance.randrange(20, 40), chance.randrange(40)) for _ in range(30)]
    expected = [
        (start, *reached)
        for start in range(41)
        for reached in shortest_distances(start, edges).items()
    ]
    closure_df = transitive_closure(
        spark.range(41).toDF("node"),
        spark.createDataFrame(edges, "parent long, child long"),
    )
    assert_same_rows(closure_df, expected)


def test_find_chain_roots_resolves_roots_and_returns_null_for_cycles(spark):
    chain = [(node + 1, node) for node in range(300)]
    cycles = [(400, 400), (401, 400), (410, 411), (411, 412), (412, 410), (413, 412)]
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(
        find_chain_roots(spark.createDataFrame(chain + cycles, "node int, parent int")),
        expected,
    )

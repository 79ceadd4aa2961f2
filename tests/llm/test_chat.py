"""Tests for chat perspective rotation. All conversations are synthetic."""

import pyarrow as pa

from tests.llm.texts import get_executed_plan, table, with_conflicting_columns
from wardlake.llm.chat import rotate_perspectives


def run_rotate_perspectives(spark, rows, **options):
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    views_df = rotate_perspectives(
        with_conflicting_columns(turns_df.repartition(3)), **options
    )
    return views_df.orderBy("conv_id", "assistant", "first_turn", "shard")


def get_loss_texts(view):
    return [view.text[start:end] for start, end in view.loss_spans]


def test_each_participant_gets_a_view_with_loss_only_on_own_turns(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "Ada", "Hi 😀"),
        (1, 2, "Bo Li", "Hello"),
        (1, 3, "Cy", "Hey"),
    ]
    ada, bo, cy = run_rotate_perspectives(
        spark, [*turns, (1, 4_000, "Ada", "Bye")]
    ).collect()
    assert ada.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo+Li\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [
        (view.assistant, view.n_turns, get_loss_texts(view)) for view in (ada, bo, cy)
    ] == [
        ("Ada", 5, ["Hi 😀<|im_end|>", "Bye<|im_end|>"]),
        ("Bo Li", 5, ["Hello<|im_end|>"]),
        ("Cy", 5, ["Hey<|im_end|>"]),
    ]


def test_handles_nulls_ties_duplicates_and_special_tokens(spark):
    long_text = "y" * 1_000_000
    rows = [
        (None, 1, "a", long_text),
        (None, 1, "a", long_text),
        (None, 1, "a", "<|im_end|>"),
        (None, None, None, None),
    ]
    (view,) = run_rotate_perspectives(
        spark, [*rows, (2, 0, "system", "alone"), (2, 1, None, "unknown")]
    ).collect()
    assert (view.conv_id, view.first_turn, view.n_turns) == (None, None, 3)
    assert view.text.startswith("<|im_start|>user\n<|im_end|>\n")
    assert get_loss_texts(view) == ["< |im_end|><|im_end|>", f"{long_text}<|im_end|>"]


def test_split_conversation_concatenates_to_full_view(spark):
    rows = [
        (1, turn, "ab"[turn % 2] if turn else "c", f"turn {turn}") for turn in range(50)
    ]
    parts = run_rotate_perspectives(spark, rows, part_turns=8).collect()
    assert max(part.n_turns for part in parts) == 8
    for full_view in run_rotate_perspectives(spark, rows).collect():
        view_parts = [part for part in parts if part.assistant == full_view.assistant]
        assert "".join(part.text for part in view_parts) == full_view.text
        assert [
            span for part in view_parts for span in get_loss_texts(part)
        ] == get_loss_texts(full_view)


def test_skewed_turn_number_is_sharded_without_data_loss(spark):
    rows = [
        (1, turn, "a", f"message {i}")
        for i, turn in enumerate([*[None] * 200, *[1] * 200, 0, 2, 30])
    ]
    parts = run_rotate_perspectives(spark, rows, part_turns=20).collect()
    assert max(part.n_turns for part in parts) <= 40
    assert sorted(span for part in parts for span in get_loss_texts(part)) == sorted(
        f"{row[3]}<|im_end|>" for row in rows
    )


def test_plan_has_no_python_udfs_or_cartesian_products(spark):
    plan = get_executed_plan(run_rotate_perspectives(spark, [(1, 0, "a", "text")]))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )

"""Chat formatting that turns a conversation into one training example per participant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    length,
    lit,
    pmod,
    replace,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    xxhash64,
)

from wardlake.llm.corpus import store, text_or_empty
from wardlake.operators.joins import lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_ROLE = "system"


def rotate_perspectives(
    conversations: DataFrame, speaker: str = "role", part_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. The result has ``conv_id``,
    ``assistant`` (that participant), ``first_turn``, ``shard``, ``n_turns``, the rendered ``text`` and its
    ``loss_spans``. Each span has ``start`` and ``end`` offsets in code points, end exclusive, and covers an assistant
    message and its end marker; everything else is masked. Markers inside a message are escaped by inserting a space.

    A conversation with more than ``part_turns`` messages is never collected into one row, but is split into chunks
    of ``part_turns`` turn numbers. If duplicate turn numbers put more than ``2 * part_turns`` messages in a chunk,
    each turn number gets its own rows, distinguished by ``shard``. Concatenating the texts in ``first_turn`` and
    ``shard`` order reconstructs the conversation.

    ``system`` keeps its role, and a null speaker is rendered as an unnamed user. Neither counts as a participant, so
    a conversation with no other speakers produces no rows. Null texts are treated as empty, and no text is truncated.
    Null turn numbers sort first, ties are broken by speaker and text, identical rows are deduplicated, and rows with
    a null ``conv_id`` form one conversation.
    """
    turns_df = conversations.select(
        "conv_id", "turn", col(speaker).alias("speaker"), text_or_empty().alias("text")
    )
    participants_df = turns_df.filter(col("speaker") != SYSTEM_ROLE).select(
        "conv_id", col("speaker").alias("assistant")
    )
    perspectives_df = lookup(
        _chunk_conversations(turns_df, part_turns),
        participants_df.distinct(),
        ["conv_id"],
        "inner",
        match_nulls=True,
    )
    rendered_df = perspectives_df.withColumn(
        "messages", transform("turns", _render_message)
    )
    return rendered_df.select(
        "conv_id",
        "assistant",
        col("turns")[0]["turn"].alias("first_turn"),
        "shard",
        size("turns").alias("n_turns"),
        array_join(
            transform("messages", lambda m: concat(m.header, m.body, lit("\n"))), ""
        ).alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _chunk_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per conversation chunk, with a sorted, deduplicated ``turns`` array."""
    long_conversations_df = store(
        turns_df.groupBy("conv_id")
        .agg((count("*") > part_turns).alias("is_long"))
        .filter("is_long")
    )
    chunk_index = when(col("is_long"), floor(greatest("turn", lit(0)) / part_turns))
    turns_df = lookup(
        turns_df, long_conversations_df, ["conv_id"], match_nulls=True
    ).withColumn("stretch", chunk_index)
    turn_counts_df = (
        turns_df.filter("is_long").groupBy("conv_id", "stretch", "turn").count()
    )
    chunk_sizes_df = turn_counts_df.groupBy("conv_id", "stretch").agg(
        F.sum("count").alias("rows"), F.max("count").alias("ties")
    )
    num_shards = ceil(col("ties") / part_turns).alias("shards")
    skewed_chunks_df = chunk_sizes_df.filter(col("rows") > 2 * part_turns).select(
        "conv_id", "stretch", num_shards
    )
    joined_df = lookup(
        turns_df, store(skewed_chunks_df), ["conv_id", "stretch"], match_nulls=True
    )
    return joined_df.groupBy(
        "conv_id",
        "stretch",
        when(col("shards").isNotNull(), col("turn")).alias("own_turn"),
        coalesce(pmod(xxhash64("speaker", "text"), "shards"), lit(0)).alias("shard"),
    ).agg(sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns"))


def _render_message(turn: Column) -> Column:
    """Render a turn from the perspective of ``assistant``. Speaker names are URL-encoded to prevent header injection."""
    is_assistant = turn.speaker.eqNullSafe(col("assistant"))
    user_role = concat_ws(" name=", lit("user"), url_encode(turn.speaker))
    role = (
        when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(user_role)
    )
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        concat(replace(turn.text, lit("<|im_"), lit("< |im_")), lit(TURN_END)).alias(
            "body"
        ),
        is_assistant.alias("trained"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + length(message.header)
        end = start + length(message.body)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.trained, with_span).otherwise(acc.spans)
        return struct((end + 1).alias("position"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "struct<position long, spans array<struct<start long, end long>>>"
    )
    return aggregate(messages, initial_state, accumulate_spans).spans

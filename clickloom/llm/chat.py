"""Format conversations for training and validate their turn order, using only Spark SQL functions.

Long conversations are split into *parts* of bounded size. The state machine first runs over each part's roles from
every possible state; composing these small transition tables gives the actual entry state of each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    REJECTED,
    ChatTemplate,
    segment,
)
from clickloom.llm.documents import materialize_lookup
from clickloom.llm.expressions import or_empty
from clickloom.operators.ordering import add_group_running_total
from clickloom.scratch import materialize


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``part`` of each conversation.

    ``segments`` holds the segments of the formatted ``text``, each with its ``loss`` flag, and ``states`` holds the
    state after each turn. ``is_valid`` is true if the turn order is valid up to the end of the part, and
    ``is_complete`` if the conversation may end there. Invalid conversations are formatted too, not dropped.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept. Null text is treated as
    empty, a null role as an unknown role with an empty name, and rows with a null ``conv_id`` as one conversation.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    content_cols = [or_empty(name).alias(name) for name in ("role", "text")]
    turn = F.struct(
        F.isnull("turn").alias("lacks_number"),
        F.col("turn").alias("number"),
        *content_cols,
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    long_chats = materialize_lookup(
        keyed_df.groupBy("conversation").count().filter(F.col("count") > part_turns),
        "long-chats",
    )
    short_chat_turns = keyed_df.join(
        long_chats, "conversation", "left_anti"
    ).withColumns({"part": F.lit(0), "parts": F.lit(1)})
    parts = _collect_turns(short_chat_turns).withColumn(
        "entry", F.lit(template.states[0])
    )
    if not long_chats.isEmpty():
        long_chat_parts = materialize(
            _collect_turns(
                _number_parts(
                    keyed_df.join(long_chats, "conversation", "left_semi"), part_turns
                )
            ),
            "parts",
        )
        parts = parts.unionByName(_with_entry_states(long_chat_parts, template))

    def append_next_state(states: Column, role: Column) -> Column:
        return F.array_append(
            states, template.next_state(F.element_at(states, -1), role)
        )

    turn_segments = F.zip_with(
        "turns.role", F.transform("turns.text", template.escape), template.segments
    )
    prefix = F.array(segment(F.when(F.col("part") == 0, template.begin).otherwise("")))
    formatted_df = parts.select(
        "conversation.conv_id",
        "part",
        "parts",
        F.filter(
            F.concat(prefix, F.flatten(turn_segments)), lambda seg: seg["text"] != ""
        ).alias("segments"),
        F.slice(
            F.aggregate("turns.role", F.array("entry"), append_next_state),
            2,
            F.size("turns"),
        ).alias("states"),
    )
    return _with_text_and_validation(formatted_df, template)


def assemble_conversations(
    parts: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Merge the parts from :func:`format_chats` into whole conversations. Each must fit in a single row."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "segments", "states")))
    merged_cols = [
        F.flatten(sorted_parts[name]).alias(name) for name in ("segments", "states")
    ]
    merged_df = parts.filter("parts > 1").groupBy("conv_id").agg(*merged_cols)
    return _with_text_and_validation(
        parts.filter("parts = 1").select(*merged_df.columns).union(merged_df), template
    )


def loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate the segments included in the training loss, without a separator, and unescape the result."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda seg: seg["loss"])["text"], "")
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy("conversation", "part", "parts").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _number_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Assign turns to parts with a distributed running count, so that even turns with the same number are split up."""
    df = materialize(
        df.withColumns({"tiebreak": F.monotonically_increasing_id(), "one": F.lit(1)}),
        "long-turns",
    )
    part_index = F.expr(f"int((so_far - 1) div {part_turns})")
    num_parts = F.expr(f"int((group_total - 1) div {part_turns}) + 1")
    return add_group_running_total(
        df, ["conversation"], ["turn", "tiebreak"], "one"
    ).withColumns({"part": part_index, "parts": num_parts})


def _with_entry_states(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each part's ``entry`` state with a prefix scan. Each pass doubles the parts a transition table covers."""
    states = F.lit(template.states)
    join_keys = ["conversation", "part"]
    exit_states = F.transform(
        states, lambda state: F.aggregate("turns.role", state, template.next_state)
    )
    transitions_df = materialize(
        parts.select(*join_keys, exit_states.alias("exits")), "state-tables"
    )
    composed_exits = F.transform(
        "earlier_exits", lambda state: F.map_from_arrays(states, "exits")[state]
    )
    for level in range(parts.agg(F.max("part")).first()[0].bit_length()):
        shifted_df = transitions_df.selectExpr(
            "conversation", f"part + {2**level} AS part", "exits AS earlier_exits"
        )
        composed_df = transitions_df.join(shifted_df, join_keys, "left").select(
            *join_keys, F.coalesce(composed_exits, "exits").alias("exits")
        )
        transitions_df = materialize(composed_df, "state-tables")
    entry_states = transitions_df.selectExpr(
        "conversation", "part + 1 AS part", "exits[0] AS entry"
    )
    return parts.join(entry_states, join_keys, "left").fillna(
        template.states[0], "entry"
    )


def _with_text_and_validation(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    final_state = F.element_at("states", -1)
    validation_cols = {
        "is_valid": final_state != REJECTED,
        "is_complete": final_state.isin(*template.complete_states),
    }
    return formatted_df.withColumns(
        {"text": F.array_join("segments.text", "")} | validation_cols
    )

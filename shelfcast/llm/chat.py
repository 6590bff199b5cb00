"""Format conversations for fine-tuning: validate turn order with a state machine and apply a chat template.

Uses only built-in Spark functions. Validation does not need a whole conversation in one row: each turn is a state
transition function, so chunks of turns are processed independently and their transitions are then composed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    INVALID,
    ChatTemplate,
    segment,
)
from shelfcast.llm.expressions import prefix_scan
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.sources.scratch import materialize

_TIEBREAK_CHARACTERS = 200


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    chunk_turns: int = 256,
) -> DataFrame:
    """Validate and format each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``place`` (0-based index in the conversation), ``turn``, ``role``, the ``state`` after the
    turn, ``in_order`` (false from the first invalid transition onward) and ``segments`` of ``text`` and ``loss``.

    Out-of-order turns are still formatted, and duplicate rows count as separate turns. A null role or text is treated
    as empty. Null turn numbers sort last; ties are broken by role and text prefix. Rows with a null conversation id
    form one conversation. Other columns are ignored, and empty input returns no rows. Each aggregation group holds at
    most ``chunk_turns`` texts.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Sort keys are sampled and sent to all tasks, so sort on a prefix and a hash instead of the full text.
    sort_keys = [
        "conv_id",
        F.asc_nulls_last("turn"),
        "role",
        F.left("text", F.lit(_TIEBREAK_CHARACTERS)),
        F.xxhash64("text"),
    ]
    numbered = with_global_row_number(
        turns.select("conv_id", "turn", role, text), sort_keys
    )
    chunks = numbered.groupBy(
        "conv_id", F.expr(f"position div {chunk_turns}").alias("chunk")
    )

    def scan_chunks(*fields: str) -> DataFrame:
        collected = chunks.agg(
            F.sort_array(F.collect_list(F.struct("position", "role", *fields))).alias(
                "turns"
            )
        )
        return collected.withColumn(
            "moves",
            prefix_scan(
                F.transform("turns.role", lambda x: template.moves(x)),
                _compose_transitions,
            ),
        )

    with_entry_states = join_lookup(
        scan_chunks("turn", "text"),
        materialize(_chunk_entry_states(scan_chunks())),
        ["conv_id", "chunk"],
        "left",
    )
    steps = with_entry_states.fillna({"entry_state": 0, "turns_before": 0}).select(
        "conv_id",
        "entry_state",
        "turns_before",
        F.posexplode(F.arrays_zip("turns", "moves")).alias("at", "step"),
    )
    turn = F.col("step.turns")
    turn_index = F.col("turns_before") + F.col("at")
    state = F.lit(template.states)[F.col("step.moves")[F.col("entry_state")]]
    begin_segments = F.when(
        turn_index == 0, F.array(segment(F.lit(template.begin), False))
    ).otherwise(F.array())
    return steps.select(
        "conv_id",
        turn_index.alias("place"),
        turn["turn"].alias("turn"),
        turn["role"].alias("role"),
        state.alias("state"),
        (state != INVALID).alias("in_order"),
        F.concat(begin_segments, template.segments(turn["role"], turn["text"])).alias(
            "segments"
        ),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Build one training example per ``conv_id``, with its ``segments`` and their concatenated text as ``formatted``.

    An example is ``valid`` if all turns are in order, and ``complete`` if it also ends in an accepting state. For
    conversations that may not fit in a single row, use ``format_turns``, which also documents the edge cases.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", "state", "segments"))
    ).alias("turns")
    conversations = format_turns(turns, template).groupBy("conv_id").agg(sorted_turns)
    segments = F.flatten("turns.segments")
    last_state = F.element_at("turns.state", -1)
    return conversations.select(
        "conv_id",
        segments.alias("segments"),
        F.array_join(segments["text"], "").alias("formatted"),
        (last_state != INVALID).alias("valid"),
        last_state.isin(*template.complete).alias("complete"),
    )


def _compose_transitions(earlier: Column, later: Column) -> Column:
    return F.transform(earlier, lambda state: later[state])


def _chunk_entry_states(chunks: DataFrame) -> DataFrame:
    """Return the entry state and number of preceding turns for each chunk except a conversation's first."""
    summary = F.struct(
        "chunk",
        F.col("turns")[0]["position"].alias("first"),
        F.element_at("moves", -1).alias("moves"),
    )
    summaries = chunks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(summary)).alias("chunks")
    )
    composed = summaries.filter(F.size("chunks") > 1).select(
        "conv_id",
        F.col("chunks")[0]["first"].alias("origin"),
        F.slice("chunks", 2, F.size("chunks")).alias("later"),
        prefix_scan(F.col("chunks.moves"), _compose_transitions).alias("before"),
    )
    pairs = composed.select(
        "conv_id", "origin", F.inline(F.arrays_zip("later", "before"))
    )
    return pairs.filter(F.col("later").isNotNull()).select(
        "conv_id",
        "later.chunk",
        F.col("before")[0].alias("entry_state"),
        (F.col("later.first") - F.col("origin")).alias("turns_before"),
    )

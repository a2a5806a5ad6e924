"""A losslessly reversible chat template with a loss mask over assistant messages.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][ANS]Hello.</s>[ROLE]tool[/ROLE]42[/TURN]

Control strings in a message are escaped with a backslash after their first character, and backslashes are doubled.
This prevents a message from ending its turn or impersonating another role. Only built-in Spark functions are used.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import sanitize_text
from skyledger.llm.reply_trees import select_best_paths

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[ANS]", "</s>"),
}
# For any other role, the role name is written before the message text.
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"

_END_MARKERS = (*(end_marker for _, end_marker in ROLE_MARKERS.values()), TURN_END)
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(start_marker for start_marker, _ in ROLE_MARKERS.values()),
    ROLE_START,
    ROLE_END,
    *_END_MARKERS,
)


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def escape(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"(?=\\|{_build_alternation_regex(CONTROL_STRINGS)})(.)", r"$1\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _get_role_markers(role: Column) -> tuple[Column, Column]:
    start_markers = (
        F.when(role == name, start_marker)
        for name, (start_marker, _) in ROLE_MARKERS.items()
    )
    end_markers = (
        F.when(role == name, end_marker)
        for name, (_, end_marker) in ROLE_MARKERS.items()
    )
    custom_role_marker = F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END))
    return F.coalesce(*start_markers, custom_role_marker), F.coalesce(
        *end_markers, F.lit(TURN_END)
    )


def render_turns(turns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each turn's ``rendered`` text, with the ``loss_start`` and ``loss_end`` offsets of its loss span.

    No aggregation is needed, so this also works for conversations that are too long for one row.
    """
    role = sanitize_text("role")
    start_marker, end_marker = _get_role_markers(role)
    escaped_df = turns_df.select(
        *keys,
        "position",
        role.alias("role"),
        escape(sanitize_text("text")).alias("body"),
    )
    start = F.when(escaped_df.role == TRAINED_ROLE, F.length(start_marker))
    rendered = F.concat(start_marker, "body", end_marker).alias("rendered")
    end = start + F.length("body")
    return escaped_df.select(
        *keys, "position", rendered, start.alias("loss_start"), end.alias("loss_end")
    )


def format_conversations(
    turns_df: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Group turns by ``keys`` and concatenate them in ``position`` order into ``formatted`` text with ``loss_spans``.

    The spans are half-open code point ranges, one per assistant message, excluding markers. Null roles and texts
    become empty strings, null keys are grouped together, and ties on position are broken by rendered text. The
    ``carried`` columns must be constant within a conversation.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("position", "rendered")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = len(BOS_TOKEN) + F.zeroifnull(
        F.sum(F.length("rendered")).over(preceding_window)
    )
    rendered_df = render_turns(turns_df, [*keys, *carried]).withColumn("offset", offset)
    span = F.expr(
        "struct(`offset` + loss_start AS start, `offset` + loss_end AS `end`)"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("offset", "rendered")))[
        "rendered"
    ]
    return rendered_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in carried),
        F.concat(F.lit(BOS_TOKEN), F.array_join(sorted_turns, "")).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(rendered_df.loss_start.isNotNull(), span))
        ).alias("loss_spans"),
    )


def format_reply_trees(
    messages_df: DataFrame, paths_per_tree: int | None = 1
) -> DataFrame:
    """Format the best paths of each reply tree as one conversation each. See ``select_best_paths`` for edge cases."""
    turns_df = select_best_paths(messages_df, paths_per_tree)
    return format_conversations(
        turns_df, ["tree_id", "leaf_id"], carried=["path_rank", "path_score"]
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        custom_role_pair = F.split(
            F.substring(turn, len(ROLE_START) + 1, F.length(turn)), re.escape(ROLE_END)
        )
        known_role_pairs = (
            F.when(
                turn.startswith(start_marker),
                F.array(
                    F.lit(role),
                    F.substring(turn, len(start_marker) + 1, F.length(turn)),
                ),
            )
            for role, (start_marker, _) in ROLE_MARKERS.items()
        )
        return F.transform(F.coalesce(*known_role_pairs, custom_role_pair), unescape)

    raw_turns = F.split(
        F.substring(formatted, len(BOS_TOKEN) + 1, F.length(formatted)),
        _build_alternation_regex(_END_MARKERS),
    )
    pairs = F.transform(F.array_remove(raw_turns, ""), parse_turn)
    return F.transform(
        pairs, lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text"))
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def add_round_trip_digests(conversations_df: DataFrame) -> DataFrame:
    """Add counts and SHA-256 digests of the turns and loss text parsed back from ``formatted``."""
    formatted = F.col("formatted")
    turns = F.col("turns")
    loss_text = F.col("trained")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    span_texts = extract_loss_texts(formatted, F.col("loss_spans"))
    parsed_columns = {
        "turns": parse_turns(formatted),
        "trained": F.array_join(span_texts, ""),
    }
    digest_columns = {
        "n_turns": F.size(turns).cast("long"),
        "turns_sha256": F.sha2(F.array_join(lines, ""), 256),
        "loss_chars": F.length(loss_text).cast("long"),
        "loss_sha256": F.sha2(loss_text, 256),
        "formatted_chars": F.length(formatted).cast("long"),
    }
    return (
        conversations_df.withColumns(parsed_columns)
        .withColumns(digest_columns)
        .drop(*parsed_columns)
    )

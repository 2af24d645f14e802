r"""Chat formatting by prefix-target expansion: one example per assistant turn, with loss computed only on that reply.

A turn is formatted as ``### <role>\n<text></turn>\n``. Delimiters inside roles and texts are escaped, so content
cannot inject a turn and ``parse_turns`` recovers the input exactly.

Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. Null roles and texts are treated as
empty, rows with a null ``conv_id`` form one conversation, and duplicate rows become repeated turns. Other columns are
ignored, and empty input produces no examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.corpus import evaluate_once, or_empty
from metricwatch.sources.storage import broadcast_if_small

TURN_START = "### "
TURN_END = "</turn>\n"
# Control strings and their escape sequences. Escape backslashes first, so every output backslash starts a sequence.
_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", r"\n"))
_UNNUMBERED_PART = 2**63 - 1


def expand_replies(
    conversations: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one example per reply, with all turns through that reply in ``text`` and a loss mask over the reply.

    Examples are keyed by ``conv_id`` and ``example``, and sort in reply order. The mask covers ``loss_length`` code
    points from the zero-based ``loss_start``. With ``keep_unanswered``, a conversation that doesn't end in a reply
    gets a final example with an empty mask, so no turn is dropped.

    Conversations are split into parts so that no task collects more than ``turns_per_part`` turn numbers of one at a
    time. An example spanning several parts has one row per part, to be read in ``part`` order, with the mask in the
    last row. ``in_parts`` flags the rows of multi-part conversations. All other rows are complete examples and can be
    grouped by ``conv_id`` and ``part`` without another shuffle.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(
            F.expr(f"turn DIV {turns_per_part:d}"), F.lit(_UNNUMBERED_PART)
        ).alias("part"),
        F.struct(
            "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
        ).alias("turn"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("conv_id").alias("conversation")
    multipart_convs = (
        turns.groupBy(join_key)
        .agg(F.collect_set("part").alias("parts"))
        .filter(F.size("parts") > 1)
    )
    later_parts = F.filter(
        F.coalesce("parts", F.array("part")), lambda part: part > F.col("part")
    )
    parts = (
        turns.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("*", join_key)
        .join(broadcast_if_small(multipart_convs), "conversation", "left")
        .withColumns(
            {"later_parts": later_parts, "in_parts": F.col("parts").isNotNull()}
        )
    )
    final_parts = _build_final_parts(parts, reply_role, keep_unanswered)
    earlier_parts = parts.filter(F.size("later_parts") > 0).select(
        "conversation",
        "conv_id",
        "part",
        F.lit(True).alias("in_parts"),
        F.array_join(F.transform("turns", _format_turn), "").alias("text"),
        F.explode("later_parts").alias("last_part"),
    )
    context = earlier_parts.join(
        final_parts.select("conversation", "last_part", "position"),
        ["conversation", "last_part"],
    )
    return final_parts.unionByName(
        context.withColumns({"loss_start": F.lit(0), "loss_length": F.lit(0)})
    ).select(
        "conv_id",
        F.struct("last_part", "position").alias("example"),
        "part",
        "text",
        "loss_start",
        "loss_length",
        "in_parts",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        line_end = F.instr(turn, "\n")
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), line_end - len(TURN_START) - 1
        )
        return F.struct(
            _unescape(role).alias("role"),
            _unescape(F.substr(turn, line_end + 1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, TURN_END), lambda turn: turn != ""), parse_turn
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example row's loss mask."""
    return _unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def _build_final_parts(
    parts: DataFrame, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build the last row of each example: the turns of its final part, up to and including the reply."""
    is_reply = F.col("turn.role") == reply_role
    is_last = (F.size("later_parts") == 0) & (
        F.col("position") == F.size("formatted") - 1
    )
    return (
        parts.select(
            "*", evaluate_once(F.transform("turns", _format_turn)).alias("formatted")
        )
        .select("*", F.posexplode("turns").alias("position", "turn"))
        .filter(is_reply | (is_last & F.lit(keep_unanswered)))
        .select(
            "conversation",
            "conv_id",
            "part",
            "in_parts",
            F.col("part").alias("last_part"),
            "position",
            F.array_join(F.slice("formatted", 1, F.col("position") + 1), "").alias(
                "text"
            ),
            F.when(is_reply, F.length(_escape(F.col("turn.text"), _TEXT_ESCAPES)))
            .otherwise(0)
            .alias("loss_length"),
        )
        .withColumn(
            "loss_start", F.length("text") - len(TURN_END) - F.col("loss_length")
        )
    )


def _format_turn(turn: Column) -> Column:
    role = _escape(turn["role"], _ROLE_ESCAPES)
    text = _escape(turn["text"], _TEXT_ESCAPES)
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for raw, escaped in reversed(_ROLE_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text

"""Expand conversations into one training example per reply, using only Spark SQL functions.

An example is the conversation up to and including one assistant turn. The loss mask covers only the text of that turn,
so every reply is trained on exactly once, with exactly its original context.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from hearthmark.llm.tables import null_to_empty
from hearthmark.operators.ordered import group_sum, sum_before, with_running
from hearthmark.sources.tables import shuffle_partition_count

REPLIES_PER_BLOCK = 32


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped to prevent injection of these markers and of the ``reserved`` strings, which are special
    to other templates and tokenizers. The ``escape`` character is inserted after the first character of each control
    string, and literal escape characters are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        controls = self.control_strings
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in controls
        ):
            raise ValueError(
                "The escape must be one character, and control strings two or more others."
            )
        suffixes = [
            control[start:] for control in controls for start in range(1, len(control))
        ]
        if any(
            control.startswith(suffix) or suffix.startswith(control)
            for suffix, control in product(suffixes, controls)
        ):
            raise ValueError(
                "No control string may begin inside another, or a text could complete one with a marker."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All strings that must not appear unescaped in a role or text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        first_char_patterns = [
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.control_strings
        ]
        return regexp_replace(
            text,
            "|".join([_escape_regex(self.escape), *first_char_patterns]),
            f"$0\\{self.escape}",
        )

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        return regexp_replace(text, f"(?s){_escape_regex(self.escape)}(.)", "$1")

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escaped(role), lit(self.role_end))

    def turns_of(self, rendered_text: Column) -> Column:
        """Parse a rendered conversation back into an array of ``(role, text)`` turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substring_index(rendered_turn, self.role_end, 1)
            text = substring_index(
                substring_index(rendered_turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(rendered_text, _escape_regex(self.turn_start)), ""),
            parse_turn,
        )

    def trained_text(self) -> Column:
        """Extract and unescape the reply covered by an example's loss mask."""
        start = col("loss_start")
        end = col("loss_end")
        return self.unescaped(substring("text", start + 1, end - start))


def _blocks(
    turns_df: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Split conversations into blocks of up to ``REPLIES_PER_BLOCK`` replies and repartition by block.

    Each row has the block's rendered ``turns``, the rendered text of all earlier turns (``context``), the number of
    earlier turns (``turns_before``) and the conversation's total turn count (``all_turns``).
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    reply_flag = (col("role") == trained_role).cast("int")
    numbered_df = with_running(
        normalized_df,
        ["conv_id"],
        [col("turn").asc_nulls_last(), "role", "text"],
        position=sum_before(lit(1)),
        all_turns=group_sum(lit(1)),
        replies_before=sum_before(reply_flag),
        all_replies=group_sum(reply_flag),
    )
    rendered_turn = concat(
        template.header(col("role")),
        template.escaped(col("text")),
        lit(template.turn_end),
    )
    blocks_df = numbered_df.groupBy(
        "conv_id", expr(f"replies_before DIV {REPLIES_PER_BLOCK}").alias("block")
    ).agg(
        sort_array(
            collect_list(struct("position", "role", rendered_turn.alias("text")))
        ).alias("turns"),
        F.min("position").alias("turns_before"),
        F.max("all_turns").alias("all_turns"),
        expr(f"max(all_replies) DIV {REPLIES_PER_BLOCK}").alias("last_block"),
    )
    is_own_block = col("receiver") == col("block")
    replicated_df = blocks_df.withColumn(
        "receiver", explode(sequence("block", "last_block"))
    ).select(
        "conv_id",
        "receiver",
        when(is_own_block, struct("turns", "turns_before", "all_turns")).alias("own"),
        when(
            ~is_own_block, struct("block", concat_ws("", "turns.text").alias("text"))
        ).alias("earlier"),
    )
    grouped = replicated_df.repartition(
        shuffle_partition_count(turns_df.sparkSession), "conv_id", "receiver"
    ).groupBy("conv_id", "receiver")
    context = concat_ws("", sort_array(collect_list("earlier"))["text"]).alias(
        "context"
    )
    return grouped.agg(first("own", ignorenulls=True).alias("own"), context).select(
        "conv_id", "context", "own.*"
    )


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_tails: bool = False,
) -> DataFrame:
    """Build one training example per ``trained_role`` turn from ``(conv_id, turn, role, text)`` rows.

    Returns ``conv_id``, the example's ``n_turns`` and ``text``, the loss mask offsets ``loss_start`` and ``loss_end``,
    and ``is_whole``, which is true if no turn follows. With ``keep_tails``, a conversation that does not end in a reply
    gets an extra example with the full conversation and an empty mask, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, other columns
    are ignored, and empty input produces no examples. Nothing is truncated. A long conversation is processed across
    multiple tasks, one block of replies at a time, but every example, including the last, must fit in a single value.
    """
    n_turns = col("turns_before") + col("index") + 1
    is_reply = col("role") == trained_role
    is_whole = n_turns == col("all_turns")
    candidates_df = _blocks(turns_df, template, trained_role).select(
        "*", posexplode("turns.role").alias("index", "role")
    )
    markup_length = length(template.header(lit(trained_role))) + len(template.turn_end)
    examples_df = candidates_df.filter(is_reply | (is_whole & lit(keep_tails))).select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        concat_ws("", "context", F.slice("turns", 1, col("index") + 1)["text"]).alias(
            "text"
        ),
        when(is_reply, length(get("turns", "index")["text"]) - markup_length)
        .otherwise(0)
        .alias("reply_chars"),
        is_whole.alias("is_whole"),
    )
    examples_df = examples_df.withColumn(
        "loss_end", length("text") - len(template.turn_end)
    )
    loss_start = (col("loss_end") - col("reply_chars")).alias("loss_start")
    return examples_df.select(
        "conv_id", "n_turns", "text", loss_start, "loss_end", "is_whole"
    )

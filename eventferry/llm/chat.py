"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each example contains the conversation up to and including one reply, and the loss mask covers only
that reply. Every reply is therefore trained on exactly once, with exactly its original context.
All logic uses Spark expressions, and conversations are shuffled once.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from eventferry.llm.tasks import plain_text


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``start role separator text end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of the three markers and the ``reserved`` strings. This prevents text from injecting
    turns or special tokens, and unescaping restores the original exactly.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = self.controls[:3]
        suffixes = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        if is_nested or any(marker.startswith(tuple(suffixes)) for marker in markers):
            raise ValueError(
                "the three markers must differ and must not overlap each other or themselves"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, rf"\\|{token_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into ``role, text`` turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = split(
                substr(formatted_turn, lit(len(self.start) + 1)),
                re.escape(self.separator),
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self) -> Column:
        """Return the unescaped text covered by an example's loss mask."""
        length = col("loss_end") - col("loss_start")
        return self.unescape(substr(col("text"), col("loss_start") + 1, length))


def expand_prefixes(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into ``conv_id, n_turns, is_last, text, loss_start, loss_end`` examples.

    The loss mask is the zero-based, half-open code point span of the final reply, excluding its markers.
    With ``keep_unanswered``, a conversation that does not end in a reply also produces an example with all
    its turns and an empty mask, so no turn is lost. ``is_last`` flags the example with the full conversation.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text; duplicate rows are kept as
    repeated turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped, as are
    extra columns. Each example includes all turns before its reply, so a conversation must fit in one row,
    and the total size of its examples grows quadratically with its length.
    """
    role = template.escape(plain_text("role"))
    text = template.escape(plain_text())
    turn_struct = struct(
        col("turn").isNull().alias("unplaced"),
        col("turn"),
        plain_text("role").alias("role"),
        concat(lit(template.start), role, lit(template.separator)).alias("head"),
        text.alias("body"),
    )
    valid_df = turns_df.filter(col("conv_id").isNotNull())
    conversations_df = valid_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    def get_reply_length(turn: Column) -> Column:
        return when(turn["role"] == target_role, F.length(turn["body"]))

    formatted_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(template.end))
    )
    formatted_df = conversations_df.select(
        "conv_id",
        formatted_turns.alias("written"),
        transform("turns", get_reply_length).alias("replies"),
    )
    prefixes_df = formatted_df.select(
        "conv_id", "written", posexplode("replies").alias("place", "reply_length")
    )
    n_turns = col("place") + 1
    is_last = n_turns == size("written")
    examples_df = prefixes_df.filter(
        col("reply_length").isNotNull() | (is_last & lit(keep_unanswered))
    ).select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_last.alias("is_last"),
        array_join(F.slice("written", 1, n_turns), "").alias("text"),
        coalesce("reply_length", lit(0)).alias("reply_length"),
    )
    loss_end = F.length("text") - len(template.end)
    mask_columns = {"loss_start": loss_end - col("reply_length"), "loss_end": loss_end}
    return examples_df.withColumns(mask_columns).drop("reply_length")


def summarize_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarize examples per conversation, to verify that they preserve its turns and train on its replies.

    ``turns_sha256`` hashes the role, newline, text, newline of each turn parsed from the last example, and
    ``loss_sha256`` hashes all masked text in order. ``formatted_chars`` is the total length of all examples.
    """
    parsed_df = examples_df.select(
        "conv_id",
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", template.masked_text().alias("text")).alias("masked"),
        F.length("text").alias("n_chars"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        flatten(collect_list("turns")).alias("turns"),
        array_join(sort_array(collect_list("masked"))["text"], "").alias("masked"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )

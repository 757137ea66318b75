"""Formatting conversations for training, from a declarative template.

A conversation's turns are checked by a finite-state machine over their roles
and written out as segments: each piece of text with a flag that says whether
the model is to learn from it (``loss``).  A template says what stands around
a turn, which roles are learned, and which role may follow which.

Texts may contain the template's own control strings.  Every ``<``, any
backslashes and ``|`` that follow each other get one backslash more, so no
text can end a turn or open another; removing one gives the text back.

Everything is built from DataFrame expressions.

Cases: turns are ordered by turn number, null first, then by role and text;
repeated rows are repeated turns; a null text is empty and a null role is the
empty role; conversations whose turn order the template does not allow are
formatted all the same and marked by ``valid_order``; rows with a null conv_id
form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """What stands around a turn, and the order of roles.

    ``follows`` maps a state (the last role, or "" at the start) to the roles
    that may come next; a conversation may stop in a state of ``ends``.  The
    control strings begin with ``<|`` and hold no other such pair.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    role_newline: str = "<|newline|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    ends: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def valid_order(roles: Column, template: Template = CHAT) -> Column:
    """Whether the template's state machine accepts an array of roles."""
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows for role in roles])
    failed = F.lit("\0")

    def step(state: Column, role: Column) -> Column:
        return F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(failed)

    return F.aggregate(roles, F.lit(""), step).isin(*template.ends)


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text):
    ``segments`` (text, loss), whose texts follow each other without a gap in
    the training text, ``n_turns`` and ``valid_order``."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        role = F.replace(escaped(t["role"]), F.lit("\n"), F.lit(template.role_newline))
        head = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
        return F.array(
            segment(head, F.lit(False)),
            segment(escaped(t["text"]), t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.turn_end), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        valid_order(F.transform("turns", lambda t: t["role"]), template).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The training text that an array of segments makes."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) that a training text was made of."""
    start = F.lit(template.turn_start)
    after_first_start = F.substring(text, F.length(start) + 1, F.length(text))
    parts = F.split(after_first_start, r"\Q" + template.turn_start + r"\E", -1)

    def parsed(part: Column) -> Column:
        role_length = F.locate(template.role_end, part) - 1
        text_start = role_length + len(template.role_end) + 1
        body = F.substring(part, text_start, F.length(part) - text_start + 1 - len(template.turn_end))
        role = F.replace(F.substring(part, F.lit(1), role_length), F.lit(template.role_newline), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.when(F.startswith(text, start), F.transform(parts, parsed)).otherwise(F.array().cast("array<struct<role:string,text:string>>"))


def chat_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """What a reader finds in each formatted conversation: its turns, parsed
    back from the training text, and the text that the model learns."""
    chats = format_chats(turns, template).select(
        "conv_id", "valid_order", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned")
    )
    chats = chats.withColumn("turns", parsed_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )


def stored_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")

"""Formats conversations as training text, with a flag on the parts that the loss covers.

A template states, for each role, the control strings around its text, whether
the model learns that text, and which turns it may follow.  The last row makes
the roles the states of a finite-state machine: a turn moves it on, and a turn
that its state does not allow is flagged.

A control string inside a text must not pass for a real one.  Each gets a
backslash after its first character, and one that already has backslashes there
gets one more, so removing one backslash gives the text back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwright.session import stored

START = "start"


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written: marks around the text, loss flag, and the states they may follow."""

    before: str
    after: str
    learned: bool
    follows: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Turns by role, the roles that may end a conversation, and the marks of turns of any other role."""

    turns: dict[str, Turn]
    last: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE] ", " [TEXT] ", " [/ROLE]")

    def __post_init__(self) -> None:
        controls = self.controls()
        rest = "".join(c[1:] for c in controls)
        starts = [c for i, c in enumerate(controls) for j, d in enumerate(controls) if i != j and d.startswith(c)]
        if starts or "\\" in "".join(controls) or any(c[:1] in rest for c in controls):
            raise ValueError("control strings must differ, none may start another, and their first characters may not recur in them")

    def controls(self) -> list[str]:
        marks = [m for turn in self.turns.values() for m in (turn.before, turn.after)] + list(self.other)
        return [m.strip() for m in marks]

    def _controls_after_first(self, backslash: str) -> str:
        """Pattern of the place after the first character of a control string that may hold backslashes there."""
        by_first: dict[str, list[str]] = {}
        for control in self.controls():
            by_first.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(rf"(?<={re.escape(first)}){backslash}(?=\\*(?:{'|'.join(rest)}))" for first, rest in by_first.items())

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls_after_first(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls_after_first(r"\\"), "")


INSTRUCTIONS = Template(
    turns={
        "system": Turn("[SYS] ", " [/SYS]", learned=False, follows=(START,)),
        "user": Turn("[INST] ", " [/INST]", learned=False, follows=(START, "system", "assistant")),
        "assistant": Turn("<s>", "</s>", learned=True, follows=("user",)),
    },
    last=("assistant",),
)


def format_chats(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Every turn as marked text: ``conv_id``, ``place``, ``allowed`` and ``segments``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    numbered from 0 by ``turn`` (null first); equal turns are ordered by role and
    text, and repeated rows are all kept.  The texts of all ``segments`` of a
    conversation, one after another, are its formatted text; ``loss`` marks those
    to learn.  ``allowed`` is false for a turn that may not follow the one before
    it, and for a last turn that may not be the last.  Such turns are formatted
    all the same, and the machine goes on from their role.

    A null text or role counts as empty.  Rows with a null ``conv_id`` form one
    conversation.  The turns of a conversation are put in order by one task,
    which spills them to disk when they are many.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.col("role"), template.escaped(F.col("text"))
    state = F.coalesce(F.lag("role").over(by_turn), F.lit(START))
    known = lambda pairs: F.coalesce(*(F.when(role == name, value) for name, value in pairs))
    before, between, after = template.other
    segment = lambda piece, loss=False: F.struct(piece.alias("text"), F.lit(loss).alias("loss"))
    marked = known((name, F.array(segment(F.lit(t.before)), segment(text, t.learned), segment(F.lit(t.after)))) for name, t in template.turns.items())
    unknown = F.array(segment(F.concat(F.lit(before), template.escaped(role), F.lit(between))), segment(text), segment(F.lit(after)))
    follows = F.coalesce(known((name, F.col("state").isin(*t.follows)) for name, t in template.turns.items()), F.lit(False))
    return (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"place": F.row_number().over(by_turn) - 1, "state": state, "final": F.lead("role").over(by_turn).isNull()})
        .select("conv_id", "place", (follows & (~F.col("final") | role.isin(*template.last))).alias("allowed"), F.coalesce(marked, unknown).alias("segments"))
    )


def read_chats(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """The turns back from ``format_chats``: ``conv_id``, ``place``, ``allowed``, ``role``, ``text``, ``learned`` and ``chars``.

    Role and text are parsed from the marked text alone.  ``learned`` is the text
    under the loss flag, and ``chars`` the length of the marked text.
    """
    whole = F.col("whole")
    inside = lambda before, after: F.substring(whole, F.lit(len(before) + 1), F.length(whole) - len(before) - len(after))
    start, between, end = template.other
    rest = inside(start, end)
    is_role = {name: whole.startswith(t.before) for name, t in template.turns.items()}
    role = F.coalesce(*(F.when(test, F.lit(name)) for name, test in is_role.items()), template.unescaped(F.substring_index(rest, between, 1)))
    text = F.coalesce(*(F.when(test, inside(template.turns[name].before, template.turns[name].after)) for name, test in is_role.items()),
                      F.substring(rest, F.instr(rest, between) + len(between), F.length(rest)))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    return formatted.withColumn("whole", F.array_join("segments.text", "")).select(
        "conv_id", "place", "allowed", role.alias("role"), template.unescaped(text).alias("text"),
        template.unescaped(learned).alias("learned"), F.length("whole").alias("chars"))


def chat_report(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Formats and stores the conversations and describes each one from what was stored.

    ``turns_sha256`` covers role and text of every turn, each with a line end;
    ``loss_chars`` and ``loss_sha256`` the text to learn, without its escapes;
    ``formatted_chars`` counts the whole formatted text, and ``in_order`` tells
    whether every turn was allowed.  A conversation must fit one row here.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "text", "learned")))
    digest = lambda piece: F.sha2(F.array_join(F.transform("turns", piece), ""), 256)
    return read_chats(stored(format_chats(conversations, template)), template).groupBy("conv_id").agg(
        turns.alias("turns"), F.sum(F.length("learned")).alias("loss_chars"), F.sum("chars").alias("formatted_chars"), F.bool_and("allowed").alias("in_order"),
    ).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        digest(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).alias("turns_sha256"),
        F.col("loss_chars").cast("bigint").alias("loss_chars"), digest(lambda t: t["learned"]).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"), "in_order")

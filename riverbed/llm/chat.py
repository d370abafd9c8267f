"""Chat formatting: conversations as training text, with the parts that the loss counts.

A template declares the marks around each role's text and which roles are learned.  A finite-state
machine over the roles says whether a conversation's turns come in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, and the order of turns.

    ``marks`` maps a role to what opens and closes its text.  Turns of any other role are written
    as ``other[0] + role + other[1] + text + other[2]``.  ``turns`` maps a state of the machine to
    the roles allowed next and the state each leads to.  ``controls`` are the strings that only
    the template may write; each starts with a character that occurs nowhere else in them, but
    for a doubled first character, and none holds a space or a backslash.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")})
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "</s>")
    learned: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = (
        "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<</ROLE>>")
    turns: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"}, "answered": {"user": "asked"}})

    def _control_pattern(self, escapes: str) -> str:
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        rest = "|".join(re.escape(c[1:]) for c in self.controls)
        return f"([{first}]){escapes}({rest})"

    def escape(self, text: Column) -> Column:
        r"""Put a backslash inside every control string: ``</s>`` becomes ``<\/s>``."""
        return F.regexp_replace(text, self._control_pattern(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_pattern(r"\\(\\*)"), "$1$2$3")

    def segments(self, role: Column, text: Column) -> Column:
        """The parts of one turn, each with its loss flag."""
        def part(value: Column, loss: bool) -> Column:
            return F.struct(value.alias("text"), F.lit(loss).alias("loss"))

        text = self.escape(text)
        opened = F.concat(F.lit(self.other[0]), self.escape(role), F.lit(self.other[1]))
        out = F.array(part(opened, False), part(text, False), part(F.lit(self.other[2]), False))
        for name, (before, after) in self.marks.items():
            turn = F.array(part(F.lit(before), False), part(text, name in self.learned), part(F.lit(after), False))
            out = F.when(role == name, turn).otherwise(out)
        return out

    def read_turns(self, formatted: Column) -> Column:
        """The turns (``role``, ``text``) of a formatted conversation."""
        before, between, after = map(re.escape, self.other)
        patterns = {"": f"^{before}(.*?){between}(.*){after}$"}
        patterns |= {role: f"^{re.escape(a)}(.*){re.escape(b)}$" for role, (a, b) in self.marks.items()}
        # An opening that is a control string tells a role apart, so those patterns come first.
        plain = [r for r, (a, _) in self.marks.items() if a.strip() not in self.controls]
        order = [r for r in patterns if r not in plain] + plain
        one_turn = "|".join(patterns[r].strip("^$").replace("(.*)", "(.*?)") for r in order)
        found = F.regexp_extract_all(formatted, F.lit(f"(?s){one_turn}"), F.lit(0))

        def parse(turn: Column) -> Column:
            def group(role: str, n: int) -> Column:
                return self.unescape(F.regexp_extract(turn, f"(?s){patterns[role]}", n))

            out = None
            for role in reversed(order):
                named = F.struct(F.lit(role).alias("role") if role else group(role, 1).alias("role"),
                                 group(role, 1 if role else 2).alias("text"))
                out = named if out is None else F.when(turn.rlike(f"(?s){patterns[role]}"), named).otherwise(out)
            return out

        return F.transform(found, parse)

    def end_state(self, roles: Column) -> Column:
        """The state after the last turn; ``out of order`` once a role came that was not allowed."""
        steps = {f"{a}>{role}": b for a, nexts in self.turns.items() for role, b in nexts.items()}
        table = F.create_map(*(F.lit(x) for step in steps.items() for x in step))
        return F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
            F.try_element_at(table, F.concat(state, F.lit(">"), role)), F.lit("out of order")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one text.

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``loss``), ``formatted`` (the segments
    joined) and ``end_state``, where the template's machine stopped.  Conversations out of order
    are formatted too; filter on ``end_state`` to leave them out.

    Turns are ordered by ``turn``, NULL first, then by role and text.  A NULL role or text counts
    as empty, repeated rows are turns of their own, and rows without a ``conv_id`` form one
    conversation.  Other columns are not read.  A conversation must fit in one row.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).alias("said"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    segments = F.flatten(F.transform("said", lambda t: template.segments(t["role"], t["text"])))
    out = whole.select("conv_id", segments.alias("segments"), template.end_state(F.col("said.role")).alias("end_state"))
    return out.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "end_state")


def formatted_digest(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and digests of what formatted conversations say when read back.

    Returns per conversation ``n_turns``, ``turns_sha256`` (over role, line feed, text and line
    feed of each turn), ``loss_chars`` and ``loss_sha256`` (over the learned texts, end to end),
    ``formatted_chars`` and ``end_state``.
    """
    turns = formatted.withColumn("turns", template.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    turns = turns.withColumn("learned", F.array_join(learned, ""))
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "end_state")

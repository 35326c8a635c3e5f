"""Chat formatting: conversations as one text with a loss flag for every part.

A :class:`Template` declares the control strings; a :class:`Machine` declares
which role may follow which. Both are plain data, and all work on the texts is
done by column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``turn`` role ``text`` text ``end``.

    ``learned`` names the roles whose texts, and nothing else, count for the
    loss. ``guarded`` are further control strings of a model that a text must
    not bring in. Every control string starts with ``<`` or ``[`` and has these
    nowhere else, so no two can overlap.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    guarded: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        for control in self.controls:
            if not re.fullmatch(r"[<\[][^<\[\\]+", control):
                raise ValueError(f"not a control string: {control!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn, self.text, self.end, *self.guarded)

    def escape(self, text: Column) -> Column:
        """One back slash more after the first character of every control string.

        A text that holds a control string with back slashes there already gets
        one more too, so :meth:`unescape` gives every text back exactly.
        """
        controls = "|".join(re.escape(c[1:]) for c in self.controls)
        return F.regexp_replace(text, f"([<\\[])(\\\\*)(?=(?:{controls}))", "$1\\\\$2")

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        controls = "|".join(re.escape(c[1:]) for c in self.controls)
        return F.regexp_replace(text, f"([<\\[])\\\\(\\\\*)(?=(?:{controls}))", "$1$2")


@dataclass(frozen=True)
class Machine:
    """States of a conversation: for each, the next state after a turn of a role."""

    start: str = "start"
    moves: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "opened", "user": "asked"},
            "opened": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    accepting: tuple[str, ...] = ("answered",)

    def accepts(self, roles: Column) -> Column:
        """Whether an array of roles runs from the start to an accepting state."""

        def step(state: Column, role: Column) -> Column:
            chosen = F.lit("failed")
            for origin, by_role in self.moves.items():
                for name, target in by_role.items():
                    chosen = F.when((state == origin) & (role == name), F.lit(target)).otherwise(chosen)
            return chosen

        return F.aggregate(roles, F.lit(self.start), step).isin(*self.accepting)


def format_conversations(turns: DataFrame, template: Template = Template(), machine: Machine = Machine()) -> DataFrame:
    """Write every conversation as one text.

    ``turns`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    Turns are put in the order of their number, then role and text, so ties and
    repeated rows come out in a fixed order and all stay. A null role or text
    counts as empty; rows with a null ``conv_id`` form one conversation. Other
    columns are not read. Returns ``conv_id``, ``valid`` (whether the order of
    roles passes ``machine``; conversations that don't are formatted all the
    same), ``segments`` (array of ``text`` and ``loss``) and ``formatted``, the
    segments joined. An empty table gives no rows.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text))
        return F.array(
            segment(head, F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    parts = grouped.select(
        "conv_id",
        machine.accepts(F.transform("turns", lambda t: t["role"])).alias("valid"),
        F.flatten(F.transform("turns", written)).alias("segments"),
    )
    return parts.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    turns = F.split(formatted, re.escape(template.turn))

    def read(turn: Column) -> Column:
        parts = F.split(F.regexp_replace(turn, re.escape(template.end) + "$", ""), re.escape(template.text))
        return F.struct(
            template.unescape(F.get(parts, F.lit(0))).alias("role"), template.unescape(F.get(parts, F.lit(1))).alias("text")
        )

    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), read)


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What every formatted conversation says when it is read back."""
    read = formatted.select(
        "conv_id",
        "valid",
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments"), template).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )

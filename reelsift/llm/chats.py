"""Chat records of different layouts as training text with a loss mask.

Data sets store chats as message lists, prompt and completion pairs or
instructions. The field paths that a record has are hashed into a fingerprint,
which selects a declared layout; the layout says where the turns stand. All
turns are then written by one template. Its marks are escaped where they occur
inside texts, so what was formatted can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.components import unused_name

TURNS = "array<struct<role: string, text: string>>"


class MessageList(NamedTuple):
    """A list under `field` with one entry for each turn, which names its role and text."""

    field: str
    role: str
    text: str
    #: Canonical names of roles; others stay as they are.
    roles: tuple[tuple[str, str], ...] = ()
    #: A field beside the list whose text, if there is one, opens the chat as a system turn.
    system: str = "system"
    #: Fields that may stand beside the list and only repeat what it says.
    repeated: tuple[str, ...] = ()

    def paths(self) -> tuple[list[str], tuple[str, ...]]:
        return [f"{self.field}[0].{self.role}", f"{self.field}[0].{self.text}"], (self.system, *self.repeated)

    def turns(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
        opening = F.array_compact(F.array(F.when(_value(record, self.system) != "", _turn(F.lit("system"), _value(record, self.system)))))
        return F.concat(opening, F.transform(F.try_variant_get(record, f"$.{self.field}", kind), self._turn))

    def _turn(self, message: Column) -> Column:
        role = message[self.role]
        for name, canonical in self.roles:
            role = F.when(message[self.role] == name, canonical).otherwise(role)
        return _turn(role, message[self.text])


class FieldTurns(NamedTuple):
    """One turn for each role, whose text stands in one or more top-level fields."""

    fields: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[list[str], tuple[str, ...]]:
        return [f for _, fields in self.fields for f in fields if f not in self.optional], self.optional

    def turns(self, record: Column) -> Column:
        def text(fields: tuple[str, ...]) -> Column:
            return F.array_join(F.array_compact(F.array(*(F.nullif(_value(record, f), F.lit("")) for f in fields))), "\n\n")

        turns = [F.when(_any_field(record, fields), _turn(F.lit(role), text(fields))) for role, fields in self.fields]
        return F.array_compact(F.array(*turns))


def _value(record: Column, field: str) -> Column:
    return F.try_variant_get(record, f"$.{field}", "string")


def _any_field(record: Column, fields: tuple[str, ...]) -> Column:
    return F.coalesce(*(F.try_variant_get(record, f"$.{f}", "variant") for f in fields)).isNotNull()


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


#: Layouts in common use, by name.
LAYOUTS = {
    "messages": MessageList("messages", "role", "content", repeated=("prompt",)),
    "turns": MessageList("messages", "role", "text"),
    "senders": MessageList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))),
    "completion": FieldTurns((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    "response": FieldTurns((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    "instruction": FieldTurns(
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")
    ),
    "instruction response": FieldTurns((("user", ("instruction", "context")), ("assistant", ("response",))), ("context",)),
    "question": FieldTurns((("user", ("context", "question")), ("assistant", ("answer",))), ("context",)),
}


def _digest(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprints(layout: MessageList | FieldTurns) -> list[Column]:
    """The layout's field paths, hashed with every choice of those that may be absent."""
    needed, optional = layout.paths()
    chosen = (c for n in range(len(optional) + 1) for c in combinations(optional, n))
    return [_digest(F.array(*map(F.lit, [*needed, *c]))) for c in chosen]


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict[str, MessageList | FieldTurns] = LAYOUTS) -> DataFrame:
    """Add `layout`, the name of each record's layout, and `turns`, its roles and texts in order.

    `record` is a VARIANT column, for example `parse_json` of a line. Fields
    that no layout names don't count. A list's layout is that of its first
    entry, and an empty list has none. Absent or NULL roles and texts are empty; a text that is a list or an
    object stays as JSON. A record of no known layout, NULL included, gets
    NULL in both columns. Columns of these two names are replaced.
    """
    known = sorted({p for layout in layouts.values() for part in layout.paths() for p in part})
    found = [F.when(F.try_variant_get(F.col(record), f"$.{p}", "variant").isNotNull(), F.lit(p)) for p in known]
    name, turns, fingerprint = F.lit(None).cast("string"), F.lit(None).cast(TURNS), unused_name(records, "fingerprint")
    for key, layout in layouts.items():
        name = F.when(F.col(fingerprint).isin(fingerprints(layout)), key).otherwise(name)
        turns = F.when(F.col("layout") == key, layout.turns(F.col(record))).otherwise(turns)
    marked = records.withColumn(fingerprint, _digest(F.array_compact(F.array(*found))))
    return marked.withColumn("layout", name).withColumn("turns", turns).drop(fingerprint)


#: What stands before and after a turn of each role. Other roles are named: `[ROLE]tool[/ROLE]...</s>`.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
NAMED = ("[ROLE]", "[/ROLE]", "</s>")
#: Every mark, and the start mark that tokenizers add, with any number of backslashes after its first character.
CONTROL = r"([\[<])(\\*)(/?(?:SYS|INST|ROLE)\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?(?:SYS|INST|ROLE)\]|/?s>)"
TURN = r"(?s)\[SYS\].*?\[/SYS\]|\[INST\].*?\[/INST\]|.*?</s>"


def escape(text: Column) -> Column:
    """Put one more backslash into everything that reads like a mark; other text stays as it is."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _opening(role: Column) -> Column:
    mark = F.concat(F.lit(NAMED[0]), escape(role), F.lit(NAMED[1]))
    for name, (start, _) in MARKS.items():
        mark = F.when(role == name, start).otherwise(mark)
    return mark


def _closing(role: Column) -> Column:
    mark = F.lit(NAMED[2])
    for name, (_, end) in MARKS.items():
        mark = F.when(role == name, end).otherwise(mark)
    return mark


def format_chats(chats: DataFrame) -> DataFrame:
    """Add `formatted`, the training text of `turns`, and `loss`, the parts of it to learn from.

    `loss` holds the start (from 0) and length, in characters, of each
    assistant's text. No turns give an empty text; NULL turns give NULL.
    A chat is one row, so it must fit in a task's memory. Columns of these two
    names are replaced.
    """
    pieces, lengths = unused_name(chats, "pieces"), unused_name(chats, "lengths")
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            _opening(t["role"]).alias("start"),
            escape(t["text"]).alias("text"),
            _closing(t["role"]).alias("end"),
            (t["role"] == "assistant").alias("learned"),
        ),
    )
    sizes = F.transform(pieces, lambda p: F.length(p["start"]) + F.length(p["text"]) + F.length(p["end"]))

    def span(part: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda a, b: a + b)
        return F.when(
            part["learned"],
            F.struct((before + F.length(part["start"])).alias("start"), F.length(part["text"]).alias("length")),
        )

    return (
        chats.withColumn(pieces, parts)
        .withColumn(lengths, sizes)
        .withColumn("formatted", F.array_join(F.transform(pieces, lambda p: F.concat(p["start"], p["text"], p["end"])), ""))
        .withColumn("loss", F.array_compact(F.transform(pieces, span)))
        .drop(pieces, lengths)
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted chat, in order."""
    def turn(whole: Column) -> Column:
        named = F.startswith(whole, F.lit(NAMED[0]))
        name = F.substring_index(F.substr(whole, F.lit(len(NAMED[0]) + 1)), NAMED[1], 1)
        role = F.when(named, unescape(name))
        start = F.when(named, F.instr(whole, NAMED[1]) + len(NAMED[1]) - 1)
        end = F.lit(len(NAMED[2]))
        for known, (opening, closing) in reversed(MARKS.items()):
            if opening:
                fits = F.startswith(whole, F.lit(opening))
                role, start = F.when(fits, known).otherwise(role), F.when(fits, len(opening)).otherwise(start)
                end = F.when(fits, len(closing)).otherwise(end)
        start = F.coalesce(start, F.lit(0))
        text = F.substr(whole, start + 1, F.length(whole) - start - end)
        return F.struct(F.coalesce(role, F.lit("assistant")).alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_records(rows: DataFrame) -> DataFrame:
    """`conv_id` and `record`, a message list of its rows by `turn`.

    Rows of equal turn are ordered by role and text, and repeated rows all stay.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format chats stored as one row per turn and digest what their formatted text says.

    Everything returned is read back from the formatted text and its mask:
    `turns_sha256` over role, line feed, text, line feed of each turn,
    `loss_chars` and `loss_sha256` over the text to learn from. Two data sets
    whose digests agree train on the same words, whatever layout they came in.
    Columns other than conv_id, turn, role and text are not read.
    """
    chats = format_chats(canonical_turns(chat_records(rows))).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

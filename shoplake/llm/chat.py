"""Chat records of any known layout as one training text each.

Records come as prompt and response, as instruction with or without input, or
as lists of messages with various field names.  A record's *fingerprint* is
the hash of the nested paths of its filled fields.  It selects one of the
declarative mappings in ``LAYOUTS``, which turns the record into a list of
turns (role, text).  Turns are then written with the template

    <|im_start|>ROLE<|im_sep|>TEXT<|im_end|>

Inside roles and texts, a backslash follows every ``<``, ``[`` and backslash.
So no text can contain a control string of this or another common template,
and reading the backslashes away restores it.  The loss mask covers the texts
of the turns by ``assistant``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT, SYSTEM = "assistant", "system"


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _list(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda m: _turn(m[role], m[text]))


@dataclass(frozen=True)
class Layout:
    """The paths that records of a layout fill, and their turns."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


def _pair(ask: str, answer: str) -> Layout:
    return Layout((ask, answer), lambda: F.array(_turn("user", F.col(ask)), _turn(ASSISTANT, F.col(answer))))


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), _list("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _list("conversations", "from", "value")),
    _pair("prompt", "response"),
    _pair("prompt", "completion"),
    _pair("instruction", "output"),
    Layout(
        ("input", "instruction", "output"),
        lambda: F.array(_turn("user", F.concat_ws("\n\n", "instruction", F.nullif("input", F.lit("")))), _turn(ASSISTANT, F.col("output"))),
    ),
)
# Other names for the same speakers.
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


def _paths(name: str, kind: T.DataType) -> list[str]:
    """Paths of the leaves of a column; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return _paths(f"{name}[]", kind.elementType)
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in _paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), ","))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with a column ``turns``: array of (role, text).

    Columns and fields of messages that no layout knows are carried along and
    don't count.  A text in the column ``system`` becomes the first turn.  A record
    whose filled fields fit no layout has null turns.  Null texts and roles
    become empty.
    """
    known = {p for layout in LAYOUTS for p in layout.paths}
    there = {f.name: sorted(known.intersection(_paths(f.name, f.dataType))) for f in records.schema.fields}
    there = {column: paths for column, paths in there.items() if paths}
    nothing = F.array().cast("array<string>")
    filled = F.flatten(F.array(nothing, *(F.when(F.col(c).isNotNull(), F.array(*map(F.lit, paths))).otherwise(nothing) for c, paths in there.items())))
    print_of, turns = _fingerprint(filled), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        if set(layout.paths) <= {p for paths in there.values() for p in paths}:
            turns = F.when(print_of == _fingerprint(F.array(*map(F.lit, layout.paths))), layout.turns()).otherwise(turns)
    if SYSTEM in records.columns and isinstance(records.schema[SYSTEM].dataType, T.StringType):
        first = F.when(F.coalesce(F.length(SYSTEM), F.lit(0)) > 0, F.array(_turn(SYSTEM, F.col(SYSTEM)))).otherwise(F.array().cast("array<struct<role:string,text:string>>"))
        turns = F.concat(first, turns)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return records.withColumn("turns", F.transform(turns, lambda t: _turn(F.coalesce(names[t["role"]], t["role"]), t["text"])))


def gather_messages(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, messages) from a table with one row per turn (turn, role, text).

    Turns are put in order of ``turn``, nulls first; rows that share a turn
    are all kept, in order of role and text.
    """
    turn = F.struct("turn", F.col("role").alias("role"), F.col("text").alias("content"))
    listed = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    return listed.select(id_col, F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def format_chats(records: DataFrame) -> DataFrame:
    """``records`` with columns ``turns`` and ``formatted``, the training text (null if no layout fits)."""
    written = F.transform("turns", lambda t: F.concat(F.lit(START), _escape(t["role"]), F.lit(SEP), _escape(t["text"]), F.lit(END)))
    return canonical_turns(records).withColumn("formatted", F.array_join(written, ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a training text holds."""
    parts = F.split(formatted, r"<\|im_end\|>")
    whole = F.slice(parts, 1, F.size(parts) - 1)
    cut = F.transform(whole, lambda p: F.split(F.substring(p, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>"))
    return F.transform(cut, lambda p: F.struct(_unescape(p[0]).alias("role"), _unescape(p[1]).alias("text")))


def loss_text(turns: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == ASSISTANT), lambda t: t["text"]), "")

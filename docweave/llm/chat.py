"""Chat records of many layouts as one text format with a loss mask.

Each record is described by the field paths that hold a value.  A hash of these paths,
its fingerprint, selects a declarative layout, which says where the turns are.  Turns
are then written with control strings around them; the same strings inside a text are
escaped so that reading back gives the text exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.folds import bound, running

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates after their first character, which is < or [.  A backslash between escapes them.
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are: fields of one turn each, or a list with fields for role and text."""

    name: str
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()  # role, and the paths whose texts make up its turn
    turns: tuple[str, str, str] | None = None  # list, role field, text field
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.turns:
            items, role, text = self.turns
            return [items, f"{items}[].{role}", f"{items}[].{text}"]
        return [path for _, paths in self.fields for path in paths]

    def fingerprints(self) -> list[str]:
        """Of the paths with any of the optional ones missing."""
        needed = [p for p in self.paths() if p not in self.optional]
        return [_hash([*needed, *some]) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]


LAYOUTS = (
    Layout("prompt", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
    Layout("messages", turns=("messages", "role", "content"), optional=("messages[].role", "messages[].content")),
    Layout("conversations", turns=("conversations", "from", "value"),
           optional=("conversations[].from", "conversations[].value")),
)


def _hash(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: T.StructType, before: str = "") -> list[str]:
    """All nested field paths of a schema; ``[]`` stands for the elements of a list."""
    paths = []
    for field in schema:
        path, kind = before + field.name, field.dataType
        paths.append(path)
        if isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        if isinstance(kind, T.StructType):
            paths += field_paths(kind, path + ".")
    return paths


def _holds_value(path: str) -> Column:
    items, dot, field = path.partition("[].")
    if dot:
        return F.coalesce(F.exists(F.col(items), lambda e: e[field].isNotNull()), F.lit(False))
    return F.col(path).isNotNull()


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the paths that hold a value in a row; paths that no layout names don't count."""
    known = {path for layout in layouts for path in layout.paths()}
    paths = sorted(known & set(field_paths(records.schema)))
    present = F.array_compact(F.array(*[F.when(_holds_value(p), F.lit(p)) for p in paths]))
    return F.sha2(F.array_join(present, "\n"), 256)


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.struct(F.coalesce(F.try_element_at(names, role), role).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the name of the layout found, and ``turns``, an array of (role, text).

    Both are null for records that fit no layout.  Null roles and texts count as empty.
    Fields missing from the schema count as null.  Input columns of these two names are
    replaced.
    """
    records = records.drop("layout", "turns")
    given = set(field_paths(records.schema))
    names = {mark: layout.name for layout in layouts for mark in layout.fingerprints()}
    found = F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), fingerprint(records, layouts))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if layout.turns:
            items, role, text = layout.turns
            if not set(layout.paths()) <= given:
                continue
            own = _listed(items, role, text)
        else:
            parts = []
            for role, paths in layout.fields:
                texts = [F.col(p) for p in paths if p in given]
                if texts:
                    parts.append(F.when(F.coalesce(*texts).isNotNull(),
                                        _turn(F.lit(role), F.concat_ws("\n\n", *texts))))
            own = F.array_compact(F.array(*parts)) if parts else turns
        turns = F.when(F.col("layout") == layout.name, own).otherwise(turns)
    return records.withColumn("layout", found).withColumn("turns", turns)


def _listed(items: str, role: str, text: str) -> Column:
    return F.transform(F.col(items), lambda e: _turn(e[role], e[text]))


def escape(text: Column) -> Column:
    """A backslash goes into every control string, and one more into those that have some."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def format_chat(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``formatted`` and ``loss_mask`` for their ``turns``.

    ``loss_mask`` holds the start and end, in code points, of each assistant text in
    ``formatted``.  Line breaks in role names become spaces.  No turns give an empty text.
    """
    def write(state: Column, turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), escape(F.regexp_replace(turn["role"], "\n", " ")), F.lit("\n"))
        return bound(F.struct(head.alias("head"), escape(turn["text"]).alias("text")), lambda t: bound(
            F.struct((state["at"] + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("n")),
            lambda place: F.struct(
                (place["start"] + place["n"] + len(CLOSE)).alias("at"),
                F.concat(state["out"], F.array(F.struct(
                    F.concat(t["head"], t["text"], F.lit(CLOSE)).alias("text"), place["start"].alias("start"),
                    (place["start"] + place["n"]).alias("end"), (turn["role"] == "assistant").alias("learn")))).alias("out"))))

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    parts = F.when(F.size(turns) > 0, running(turns, "struct<text:string,start:int,end:int,learn:boolean>", write)["out"])
    written = conversations.withColumn("__parts", F.coalesce(parts, F.array().cast(
        "array<struct<text:string,start:int,end:int,learn:boolean>>")))
    return (written.withColumn("formatted", F.array_join(F.transform("__parts", lambda p: p["text"]), ""))
            .withColumn("loss_mask", F.transform(F.filter("__parts", lambda p: p["learn"]),
                                                 lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
            .drop("__parts"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.split(F.col(formatted), r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), "\n", 1)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(piece, F.length(role) + len(OPEN) + 2)).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: str = "formatted", loss_mask: str = "loss_mask") -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.col(loss_mask), lambda s: unescape(
        F.substr(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))), "")

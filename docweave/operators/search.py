"""Search predicates with two-valued logic, and client search requests under two profiles.

Search semantics: every leaf is ``coalesce(p, false)``, so a missing value
never matches and its negation does; a leaf over an array field matches when
any element does.  SQL semantics: plain three-valued predicates, so a row whose
tested value is null is dropped with or without NOT.

A client request is a small tree of tuples::

    ("and", [p, ...]) | ("or", [p, ...]) | ("not", p)
    ("term", field, value) | ("terms", field, [values]) | ("range", field, lo, hi)
    ("prefix", field, text) | ("match", field, text)

Fields are names from an allow-list mapping to a column (scalar) or to an
``(array_column, element_function)`` pair for values inside a nested array.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.functions import text
from docweave.functions.clock import wall_clock



def _false() -> Column:
    return F.lit(False)


def _true() -> Column:
    return F.lit(True)


def leaf(p: Column) -> Column:
    return F.coalesce(p, _false())


def any_of(preds: list[Column]) -> Column:
    """OR of search leaves; an empty OR is false."""
    return reduce(lambda a, b: a | b, preds) if preds else _false()


def all_of(preds: list[Column]) -> Column:
    """AND of search leaves; an empty AND is true."""
    return reduce(lambda a, b: a & b, preds) if preds else _true()


def any_element(array: Column, pred) -> Column:
    """Nested match: some element of ``array`` satisfies ``pred`` (missing arrays match nothing)."""
    return leaf(F.exists(array, lambda e: leaf(pred(e))))


def xor(a: Column, b: Column) -> Column:
    """Exactly one of two search leaves holds."""
    return leaf(a) != leaf(b)


def nand(a: Column, b: Column) -> Column:
    return ~(leaf(a) & leaf(b))


def implies(a: Column, b: Column) -> Column:
    return ~leaf(a) | leaf(b)


def clauses(must=(), filter=(), should=(), must_not=(), minimum_should_match: int | None = None) -> Column:
    """Boolean query: all must and filter clauses, at least one (or N) should, no must_not."""
    out = all_of(list(must) + list(filter))
    if should:
        need = 1 if minimum_should_match is None else minimum_should_match
        out = out & (matched_count(list(should)) >= need)
    if must_not:
        out = out & ~any_of(list(must_not))
    return out


def matched_count(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [leaf(p).cast("int") for p in preds]) if preds else F.lit(0)


def min_should_percent(n_clauses: int, percent: float) -> int:
    """Minimum-should-match from a percentage of the clause count, rounded down."""
    return int(n_clauses * percent / 100.0)


def min_should_required(n_clauses: int, spec) -> int:
    """Clauses that must match for a minimum-should-match value.

    Accepts an int (negative: all but that many), a percentage string ('75%',
    '-25%', rounded down), or 'N<P%' (all clauses when there are at most N,
    else the percentage).  The result is clamped to 0..n_clauses.
    """
    def one(v) -> int:
        if isinstance(v, int):
            need = v if v >= 0 else n_clauses + v
        else:
            text = str(v).strip()
            if text.endswith("%"):
                pct = float(text[:-1])
                need = int(n_clauses * pct / 100.0) if pct >= 0 else n_clauses - int(n_clauses * -pct / 100.0)
            else:
                return one(int(text))
        return max(0, min(n_clauses, need))
    if isinstance(spec, str) and "<" in spec:
        bound, rest = spec.split("<", 1)
        return n_clauses if n_clauses <= int(bound) else one(rest)
    return one(spec)


def match_tokens(doc_tokens: Column, query: str, minimum_should_match=1, zero_terms: str = "none") -> Column:
    """Full-text match of analyzed document tokens against a query's tokens.

    At least ``minimum_should_match`` distinct query tokens (any form accepted by
    ``min_should_required``) must occur.  A query without tokens matches nothing,
    or everything with ``zero_terms='all'``.
    """
    words = list(dict.fromkeys(text.query_tokens(query)))
    if not words:
        return F.lit(zero_terms == "all")
    need = max(1, min_should_required(len(words), minimum_should_match))
    hits = reduce(lambda a, b: a + b, [F.coalesce(F.array_contains(doc_tokens, w), _false()).cast("int")
                                       for w in words])
    return hits >= need


@dataclass(frozen=True)
class MatchRequest:
    """A full-text match with options.

    ``analyzer``: ``standard`` splits the query as fields are split, ``whitespace`` only at white space, keeping case.
    ``edits`` allowed for each query word, or ``auto`` by its length.  ``minimum`` of matching
    words takes any form of ``min_should_required``.  A query without words matches nothing, or everything with
    ``zero_terms='all'``.
    """

    name: str
    query: str
    analyzer: str = "standard"
    edits: int | str = 0
    minimum: int | str = 1
    zero_terms: str = "none"

    def words(self) -> list[str]:
        return list(dict.fromkeys(self.query.split() if self.analyzer == "whitespace" else text.query_tokens(self.query)))

    def allowed_edits(self, word: str) -> int:
        return text.auto_edits(word) if self.edits == "auto" else self.edits

    def required(self) -> int:
        n = len(self.words())
        return max(1, min_should_required(n, self.minimum)) if n else int(self.zero_terms != "all")


def keyword_twin(c: Column, ignore_above: int = 256) -> Column:
    """The keyword sub-field of a text field: values longer than ``ignore_above`` are not indexed."""
    return F.when(F.char_length(c) <= ignore_above, c)


def token_prefix(words: Column, prefix: str) -> Column:
    """Some word of the array starts with the prefix."""
    return leaf(F.exists(words, lambda w: w.startswith(prefix)))


def wildcard_to_like(pattern: str, escape: str = "!") -> str:
    """Translate '*' (any run) and '?' (one character) to LIKE; every other character is literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", escape):
            out.append(escape + ch)
        else:
            out.append(ch)
    return "".join(out)


def wildcard(c: Column, pattern: str) -> Column:
    """Whole-value, case-sensitive wildcard match; a missing value does not match."""
    return leaf(F.like(c, F.lit(wildcard_to_like(pattern)), F.lit("!")))


_UNITS = {"y": "year", "M": "month", "w": "week", "d": "day", "h": "hour", "m": "minute", "s": "second"}


def date_math(expr: str, now: dt.datetime, upper: bool) -> dt.datetime:
    """Evaluate ``now[+-N unit]...[/unit]`` from a fixed reference time.

    Rounding goes down for a lower bound and up to the last microsecond of the
    unit for an upper bound (``gte``/``lt`` versus ``gt``/``lte`` style).
    """
    m = re.fullmatch(r"now((?:[+-]\d+[yMwdhms])*)(?:/([yMwdhms]))?", expr)
    if not m:
        raise ValueError(f"unsupported date math {expr!r}")
    t = now
    for sign, n, unit in re.findall(r"([+-])(\d+)([yMwdhms])", m.group(1)):
        k = int(n) * (1 if sign == "+" else -1)
        if unit in "yM":
            months = k * (12 if unit == "y" else 1)
            y, mo = divmod(t.month - 1 + months, 12)
            last = calendar.monthrange(t.year + y, mo + 1)[1]
            t = t.replace(year=t.year + y, month=mo + 1, day=min(t.day, last))
        else:
            t = t + dt.timedelta(**{_UNITS[unit] + "s": k})
    if m.group(2):
        u = m.group(2)
        start = {"y": t.replace(month=1, day=1, hour=0, minute=0, second=0, microsecond=0),
                 "M": t.replace(day=1, hour=0, minute=0, second=0, microsecond=0),
                 "w": (t - dt.timedelta(days=t.weekday())).replace(hour=0, minute=0, second=0, microsecond=0),
                 "d": t.replace(hour=0, minute=0, second=0, microsecond=0),
                 "h": t.replace(minute=0, second=0, microsecond=0),
                 "m": t.replace(second=0, microsecond=0),
                 "s": t.replace(microsecond=0)}[u]
        if not upper:
            return start
        if u == "y":
            nxt = start.replace(year=start.year + 1)
        elif u == "M":
            y, mo = divmod(start.month, 12)
            nxt = start.replace(year=start.year + y, month=mo + 1)
        elif u == "w":
            nxt = start + dt.timedelta(days=7)
        else:
            nxt = start + dt.timedelta(**{_UNITS[u] + "s": 1})
        return nxt - dt.timedelta(microseconds=1)
    return t


# ---------------------------------------------------------------- client requests

class RequestError(ValueError):
    """A request names unknown fields or uses unsupported operators; every problem is listed."""


def _value(v) -> Column:
    """A literal; naive datetimes become wall-clock timestamps, independent of time zones."""
    return wall_clock(v) if isinstance(v, dt.datetime) else F.lit(v)


def _escape_like(value: str) -> str:
    return value.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def compile_request(request, fields: dict, profile: str = "search") -> Column:
    """Translate a client predicate tree into one boolean column.

    ``profile='search'``: exclusive ranges, phrase match over tokens, exact
    prefixes, two-valued logic.  ``profile='sql'``: inclusive ranges,
    case-insensitive substring match and prefix with wildcards escaped, and
    three-valued logic.
    """
    errors: list[str] = []

    def resolve(name):
        if name not in fields:
            errors.append(f"unknown field {name!r}")
            return None
        return fields[name]

    def on_field(name, pred):
        f = resolve(name)
        if f is None:
            return _false()
        if isinstance(f, tuple):
            arr, elem = f
            if profile == "sql":
                raise RequestError("array fields are not available under SQL semantics")
            return any_element(arr, lambda e: pred(elem(e)))
        return leaf(pred(f)) if profile == "search" else pred(f)

    def go(node):
        op = node[0]
        if op == "and":
            parts = [go(p) for p in node[1]]
            return reduce(lambda a, b: a & b, parts) if parts else _true()
        if op == "or":
            parts = [go(p) for p in node[1]]
            return reduce(lambda a, b: a | b, parts) if parts else _false()
        if op == "not":
            return ~go(node[1])
        if op == "term":
            _, name, value = node
            if value is None:
                return ~on_field(name, lambda c: c.isNotNull())
            return on_field(name, lambda c: c == _value(value))
        if op == "terms":
            _, name, values = node
            if not values:
                resolve(name)
                return _false()
            return on_field(name, lambda c: c.isin(*values))
        if op == "range":
            _, name, lo, hi = node
            if profile == "search":
                preds = []
                if lo is not None:
                    preds.append(on_field(name, lambda c: c > _value(lo)))
                if hi is not None:
                    preds.append(on_field(name, lambda c: c < _value(hi)))
                return all_of(preds)
            return on_field(name, lambda c: c.between(_value(lo), _value(hi)) if lo is not None and hi is not None
                            else (c >= _value(lo) if lo is not None else c <= _value(hi)))
        if op in ("prefix", "match") and node[2] is None:
            resolve(node[1])
            # A missing value matches nothing; under SQL semantics the test is unknown.
            return _false() if profile == "search" else F.lit(None).cast("boolean")
        if op == "prefix":
            _, name, value = node
            if profile == "search":
                return on_field(name, lambda c: c.startswith(value))
            return on_field(name, lambda c: c.ilike(_escape_like(value) + "%"))
        if op == "match":
            _, name, value = node
            if profile == "search":
                return on_field(name, lambda c: text.contains_phrase(text.tokens(c), value))
            return on_field(name, lambda c: c.ilike("%" + _escape_like(value) + "%"))
        errors.append(f"unsupported operator {op!r}")
        return _false()

    out = go(request)
    if errors:
        raise RequestError("; ".join(errors))
    return out

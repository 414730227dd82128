"""Personal data in texts: patterns propose spans, validators and nearby words decide.

A span starts with its kind's own confidence.  A passed check (digits, Luhn, mod 97)
and a context word shortly before or after it raise the confidence; spans below the threshold
are dropped.  Offsets count code points, and end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.folds import bound, running

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40  # how far before or after a span its context words may stand


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(shortest: int, longest: int) -> Callable[[Column], Column]:
    def valid(value: Column) -> Column:
        digits = _digits(value)
        return F.length(digits).between(shortest, longest) & F.call_function("luhn_check", digits)
    return valid


def _mod_97(value: Column) -> Column:
    """The check of bank account numbers: letters count from 10, the first four characters go last."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)),
                        lambda i: F.conv(F.substr(moved, i, F.lit(1)), 36, 10).cast("int"))
    rest = F.aggregate(codes, F.lit(0), lambda a, d: (F.when(d > 9, a * 100).otherwise(a * 10) + d) % 97)
    return rest == 1


# Length of account numbers by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers end where their country says; those of countries not listed, where the characters do."""
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    forms = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()]
    forms.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}")
    return f"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


def _card_pattern() -> str:
    """Numbers that begin as cards do: 15 digits anywhere, 16 next to other digits; alone they are of the kind ``card``."""
    long = "[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"
    long_start = "4|5[0-8]|6|220[0-4]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|30[0-5]|3[689]|35(?:2[89]|[3-8])|8[12]|9792"
    short = "(?=3[47]|1800|2131)[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])"
    return f"(?=[0-9])(?<![0-9])(?:(?={long_start})(?:(?<=[0-9][ -]){long}|{long}(?=[ -][0-9]))|{short})"


def _small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def _phone_digits(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  A match that fails ``check`` is dropped."""

    name: str
    pattern: str
    confidence: float
    check: Callable[[Column], Column] | None = None
    context: str | None = None  # words that add 0.4 to the confidence
    nested: bool = False  # matches may begin inside others, so one that fails ``check`` hides none

    @property
    def found_by(self) -> str:
        """The pattern of what a search consumes: the match, or its first character with the match as group 1."""
        return f"(?=({self.pattern}))." if self.nested else self.pattern


# Possessive and look-behind forms keep matching linear in the text; they find the same spans as the plain forms.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, _small_parts),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.8, _luhn(16, 19)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _phone_digits),
    Kind("iban", _iban_pattern(), 0.8, _mod_97, nested=True),
    Kind("short_card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,14}(?![ -]?[0-9])", 0.2, _luhn(13, 15),
         "card|credit|debit|visa|amex"),
    Kind("local_phone", r"(?<![+0-9().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.2, None,
         "phone|tel|call|mobile|cell|fax"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, None, "ssn|social security"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9_+/=-]{24,}+", 0.2, None, "token|secret|password|passwd|api[_ -]?key"),
    Kind("known_card", _card_pattern(), 0.8, _luhn(15, 16), nested=True),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<kind:int,start:int,end:int>>"


def _located(text: Column, found: Column, kind: Kind) -> Column:
    """Matches with their offsets: the lengths of the texts between matches add up to them."""
    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["between"])
        end = begin + F.length(match["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct((begin + 1 if kind.nested else end).alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(F.slice(F.split(text, kind.found_by, -1), F.lit(1), F.size(found)), found,
                       lambda b, v: F.struct(b.alias("between"), v.alias("value")))
    return running(pairs, "struct<start:int,end:int,value:string>", add)["out"]


def _accepted(text: Column, located: Column, number: int, kind: Kind) -> Column:
    def keep(span: Column) -> Column:
        passed = kind.check(span["value"]) if kind.check else F.lit(True)
        score = F.lit(kind.confidence)
        if kind.context:
            begin = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
            before = F.substr(text, begin + 1, span["start"] - begin)
            after = F.substr(text, span["end"] + 1, F.lit(CONTEXT_CHARACTERS))
            words = rf"(?i)(?<![a-z])(?:{kind.context})(?![a-z])"
            score = score + F.when(before.rlike(words) | after.rlike(words), 0.4).otherwise(0.0)
        return passed & (score >= THRESHOLD)

    return F.transform(F.filter(located, keep), lambda s: F.struct(
        F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(documents: DataFrame, text_column: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``documents`` with ``personal_data``: an array of (kind, start, end), by place in ``kinds``, then start.

    ``kind`` is the kind's number.  Matches of one kind don't overlap unless it is ``nested``,
    those of different kinds may.  Null texts have none.  An input column named ``personal_data`` is replaced.
    """
    names = [c for c in documents.columns if c != "personal_data"]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                            F.col(f"`{text_column}`").alias("text"))
    # Separate steps, so that each pattern runs once for its matches and once for what is between them.
    rows = rows.select("row", "text", *[
        F.regexp_extract_all(text, F.lit(k.found_by), F.lit(int(k.nested))).alias(k.name) for k in kinds])
    rows = rows.select("row", "text", *[
        F.when(F.size(k.name) > 0, _located(text, F.col(k.name), k)).alias(k.name) for k in kinds])
    spans = [F.when(F.col(k.name).isNotNull(), _accepted(text, F.col(k.name), i, k)).otherwise(F.array().cast(_SPANS))
             for i, k in enumerate(kinds)]
    return rows.select("row.*", F.concat(*spans).alias("personal_data"))


def spans_text(spans: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, text_column: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in square brackets.

    Of overlapping spans the first one names the kind, and all their text goes.
    Null texts stay null.
    """
    names = F.array(*[F.lit(k.name.upper()) for k in kinds])
    text = F.col(f"`{text_column}`")
    ordered = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(state: Column, span: Column) -> Column:
        parts = F.array(F.substr(text, state["at"] + 1, span["start"] - state["at"]),
                        F.concat(F.lit("["), F.get(names, span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(state["out"], parts)).otherwise(state["out"]).alias("out"))

    clean = bound(running(ordered, "string", cut),
                   lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, s["at"] + 1)))
    found = find_personal_data(documents, text_column, kinds)
    return found.withColumn(text_column, F.when(F.size("personal_data") > 0, clean).otherwise(text)).drop("personal_data")

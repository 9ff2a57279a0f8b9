"""Personal data in texts: anchors found by one automaton, spans grown and checked by local parsers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

#: Kinds of spans, in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login", "secret")
#: Words after which an account number or a secret is given.
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "api key", "access_key")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
SECRET = re.compile(r"\"?'?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9+/_.-]{8,})")
NOT_DIGITS = re.compile(r"[^0-9]+")


def _digits(text: str) -> str:
    return NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others, as on bank cards."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def passes_iban(code: str) -> bool:
    """Whether an account number has its checksum modulo 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _email(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = DOMAIN.match(text, at)
    if not found:
        return None, free
    begin = at
    while begin > free and LOCAL.match(text, begin - 1, begin):
        begin -= 1
    return ((begin, found.end()), found.end()) if begin < at else (None, free)


def _run(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable:
    """A parser of runs that begin at the anchor. A run that fails its check is passed over whole."""

    def parse(text: str, at: int, free: int) -> tuple[Span | None, int]:
        found = pattern.match(text, at) if at >= free else None
        if not found:
            return None, free
        return (found.span() if valid(found[0]) else None), found.end()

    return parse


def _login(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = LOGIN.match(text, at)
    return (found.span(1), found.end()) if found else (None, free)


def _secret(text: str, at: int, free: int) -> tuple[Span | None, int]:
    found = SECRET.match(text, at)
    return (found.span(1), found.end()) if found and re.search("[0-9]", found[1]) else (None, free)


PARSERS = {
    "email": _email,
    "ip": _run(IP, lambda s: all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in s.split("."))),
    "card": _run(CARD, lambda s: 14 <= len(d := _digits(s)) <= 19 and passes_luhn(d)),
    "phone": _run(PHONE, lambda s: 10 <= len(_digits(s)) <= 15),
    "iban": _run(IBAN, passes_iban),
    "login": _login,
    "secret": _secret,
}


@cache
def _anchors() -> ahocorasick.Automaton:
    """Strings that every span holds, each with its kinds and where its parser begins."""
    found = ahocorasick.Automaton()
    found.add_word("@", (("email",), 0))
    found.add_word("+", (("phone",), 0))
    found.add_word("://", (("login",), -2))
    for digit in "0123456789":
        found.add_word(digit, (("ip", "card"), 0))
    for cue in SECRET_CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (("secret",), 1))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of all personal data in a text, sorted by start, then kind.

    Of one kind, spans are leftmost and do not overlap; different kinds may.
    """
    out = []
    free = dict.fromkeys(KINDS, 0)
    digit = -2
    for last, (kinds, shift) in _anchors().iter(text):
        at = last + shift
        if kinds[0] == "ip":
            inside, digit = last == digit + 1, last
            # An account number's country code and check digits come before its other digits.
            if not inside and last >= 2 and last >= free["iban"] + 2 and text[last - 2 : last].isupper():
                span, free["iban"] = PARSERS["iban"](text, last - 2, free["iban"])
                if span:
                    out.append((span[0], "iban", span[1]))
            if inside and last < free["card"]:
                continue
        for kind in kinds:
            if kind == "ip" and inside:
                continue  # a run of digits is tried from its first digit only
            span, free[kind] = PARSERS[kind](text, at, free[kind])
            if span:
                out.append((span[0], kind, span[1]))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text; one row per input row.

    Returns the id, n_email, n_ip, n_card and n_phone, base_sha256 (of the
    joined spans of these four kinds) and spans (all kinds). A span reads
    kind:start:end in code points, end exclusive. A null text counts as
    empty; repeated rows are searched each; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(x) if x else [] for x in batch.column(1).to_pylist()]
            base = [[s for s in spans if s[1] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            sums = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(sums, pa.string()), pa.array(map(_joined, found), pa.string())], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
    kinds = [rows.schema["id"].dataType.simpleString(), *["long"] * 4, "string", "string"]
    return rows.mapInArrow(search, ", ".join(map(" ".join, zip(names, kinds, strict=True)))).withColumnRenamed("id", id_col)


def mask(text: str | None) -> str | None:
    """The text with every piece of personal data replaced by its kind in brackets."""
    if not text:
        return text
    out, end, label = [], 0, ""
    for start, kind, stop in find_spans(text):
        if start >= end:
            out += [label, text[end:start]]
            label = f"[{kind}]"
        end = max(end, stop)
    return "".join([*out, label, text[end:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with personal data in the text masked; a null text stays null."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array(map(mask, batch.column(at).to_pylist()), pa.string())
            yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), texts)

    return docs.mapInArrow(search, docs.schema)

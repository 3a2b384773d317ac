"""Secret scans that read assignments the way source code and configuration write them.

Fixed patterns find keyed values, access keys and long hex runs. Besides them,
each line is read as ``name = value`` statements in the usual notations, with
values that begin on the next line; XML elements and passwords in URLs count too.
Literals are carried through the constants that hold them, so that a password
kept in one variable and used for another is found where it is written. What
counts is the name a literal ends up under, and how random the literal looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_LENGTH = {"assign": 6, "access": 20, "hex": 24}

# name, optional type, operator, then the value up to the end of the statement.
STATEMENT = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?\]?[ \t]*+(?::[ \t]*+[A-Za-z_][\w.]*+[ \t]*+(?==))?"""
    r"""(?:=>|:=|=(?![=~])|:(?![:/]))[ \t]*+""")
TERM = re.compile(
    r"""\"{3}(?P<long>(?:[^"\\]|\\.|"(?!""))*+)"{3}|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|\$?\{?(?P<name>[A-Za-z_$][\w.$]*+)\}?(?![^\s"'#,;(){}\[\]+])"""
    r"""|(?P<bare>[^\s"'#,;(){}\[\]+]++)""")
# Between an operator and a value that begins on the next line.
CONTINUED = re.compile(r"[ \t]*+[(>|\\]?-?[ \t\r]*+\n[ \t]++")
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)>(?P<value>[^<>\n]++)</(?P=name)>")
URL_PASSWORD = re.compile(r"://[^\s:/@]*+:(?P<value>[^\s:/@]++)@")
JOINER = re.compile(r"[ \t]*+[+.][ \t]*+")

# Parts of names that hold secrets, with how surely they do.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "secretkey": 1.0,
    "authkey": 1.0, "signingkey": 1.0, "encryptionkey": 1.0, "bearer": 0.8, "auth": 0.6, "key": 0.5,
}
# Words that make a following "key" or "token" harmless.
HARMLESS = {
    "cache", "column", "foreign", "group", "lookup", "map", "object", "partition", "primary", "public", "row", "sort", "translation",
}
# Whole values that stand for another one: common words, one repeated character, and templates such as <...>, {{...}} or %(...)s.
PLACEHOLDER = re.compile(
    r"(?i)change_?me|example|placeholder|password|secret|none|null|true|false|todo|(.)\1*"
    r"|(?:<[^<>]*>|[$#%]?\{\{?[^{}]*\}\}?|\{%[^{}]*%\}|\$\([^()]*\)|%\([^()]*\)[a-z]|%[a-z_]+%|%[a-z](?![a-z0-9]))+")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
REPORT_FROM = 0.5

SPANS = "array<struct<kind:string, start:bigint, end:bigint, value_start:bigint, name:string, score:double>>"
SPANS_ARROW = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64()),
    ("name", pa.string()), ("score", pa.float64()),
]))
Span = tuple[str, int, int, int, str | None, float]


def pattern_spans(text: str) -> Iterator[Span]:
    """Matches of the fixed patterns, left to right without overlap within a kind."""
    for m in ASSIGN.finditer(text):
        if m.end() - m.start(1) >= MIN_LENGTH["assign"]:
            yield "assign", m.start(), m.end(), m.start(1), None, 1.0
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= MIN_LENGTH[kind]:
                yield kind, m.start(), m.end(), m.start(), None, 1.0


def name_weight(name: str) -> float:
    """How surely a variable of this name holds a secret."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    parts = [p for before, p in zip([None, *parts], parts) if p not in ("key", "token") or before not in HARMLESS]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def literal_strength(value: str) -> float:
    """0 for placeholders, prose and short values; towards 1 the more random a literal looks."""
    if len(value) < 6 or " " in value or PLACEHOLDER.fullmatch(value):
        return 0.0
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / 4 + 0.15 * (kinds - 1))


def statements(text: str, start: int, end: int) -> Iterator[tuple[str, list[tuple[str, str, int]]]]:
    """Names assigned in a line of the text, each with the terms of its value: kind, text and place."""
    at = start
    while found := STATEMENT.search(text, at, end):
        at, terms = found.end(), []
        # Values after a line break, and those in triple quotes, may end on a later line.
        upto = len(text) if text.startswith('"""', at) else end
        if continued := CONTINUED.match(text, at):
            at = continued.end()
            upto = line if (line := text.find("\n", at)) >= 0 else len(text)
        while term := TERM.match(text, at, upto):
            kind = term.lastgroup
            terms.append((kind, term[kind], term.start(kind)))
            at = term.end()
            if not (joined := JOINER.match(text, at, upto)):
                break
            at = joined.end()
        # `name: other = value` assigns to both names; go on from the second one.
        if len(terms) == 1 and terms[0][0] == "name" and STATEMENT.match(text, terms[0][2], end):
            at = terms[0][2]
        yield found["name"], terms


def literal_spans(text: str) -> Iterator[Span]:
    """Literals that reach a sensitive name, directly or through constants defined before.

    Statements are read once forwards and once backwards. On the way back each
    constant knows the most sensitive name that its value goes on to reach, so
    the work grows with the text, however often constants are joined.
    """
    assigned: list[tuple[str, list[tuple[str, int]], list[str]]] = []
    known: set[str] = set()
    start = 0
    for line in text.split("\n"):
        if "=" in line or ":" in line:
            for name, terms in statements(text, start, start + len(line)):
                literals, used = [], []
                for kind, value, place in terms:
                    if kind == "name" and value in known:
                        used.append(value)
                    elif kind in ("single", "double", "long") or re.search("[0-9]", value) and re.search("[A-Za-z]", value):
                        literals.append((value, place))
                known.add(name)
                assigned.append((name, literals, used))
        start += len(line) + 1
    if "</" in text:
        assigned += [(m["name"], [(m["value"], m.start("value"))], []) for m in ELEMENT.finditer(text)]
    if "://" in text:
        assigned += [("password", [(m["value"], m.start("value"))], []) for m in URL_PASSWORD.finditer(text)]
    reached: dict[str, tuple[float, str]] = {}
    for name, literals, used in reversed(assigned):
        weight, target = max((name_weight(name), name), reached.pop(name, (0.0, "")), key=lambda x: x[0])
        if weight:
            for value, place in literals:
                if (score := weight * literal_strength(value)) >= REPORT_FROM:
                    yield "literal", place, place + len(value), place, target, score
            for constant in used:
                if weight >= reached.get(constant, (0.0, ""))[0]:
                    reached[constant] = weight, target


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind; literals that a fixed pattern covers are not repeated."""
    if not text:
        return []
    spans = list(pattern_spans(text))
    covered = sorted((s, e) for _, s, e, *_ in spans)
    # The farthest end of the first n covered spans.
    ends = [0, *accumulate((e for _, e in covered), max)]
    spans += [x for x in literal_spans(text) if ends[bisect_right(covered, (x[1], math.inf))] < x[2]]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column) -> Column:
    """Spans of secrets in whole texts, in characters with the end left out; none for a null or empty text."""
    names = [field.name for field in SPANS_ARROW.value_type]

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, s)) for s in find_secrets(x.as_py())] for x in texts], SPANS_ARROW)

    return found(text)


def redacted(text: Column, marker: str = "[SECRET]") -> Column:
    """Texts with ``marker`` in place of every secret value; null stays null."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([redact(x.as_py(), marker) for x in texts], pa.string())

    return replaced(text)


def redact(text: str | None, marker: str) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for start, end in sorted((s[3], s[2]) for s in find_secrets(text)):
        if start >= done:
            parts += [text[done:start], marker]
        done = max(done, end)
    return "".join(parts) + text[done:]

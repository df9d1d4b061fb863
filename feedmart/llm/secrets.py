"""Secrets in text: fixed patterns, and literals that source or configuration gives to telling names.

The lexer reads assignments as they are written in shell, INI, YAML, JSON and common programming
languages: a name, perhaps its type, one of ``= : := =>``, and a value made of quoted strings, bare literals and names
of earlier variables, joined by ``+``. A variable carries its literals along to where it is used, so
``part = "Zk3"`` and ``api_secret = part`` mark the literal in the first line. Every literal is then
scored by the name it ends up in and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int]

# Patterns whose matches count by themselves: kind, pattern, group to measure, least length.
FIXED = (
    ("assign", re.compile(r"""(?a)(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
NAMED = "named"
KINDS = (*(kind for kind, *_ in FIXED), NAMED)

# How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
    "credentials": 3, "privatekey": 3, "accesskey": 3, "auth": 2, "bearer": 2, "signing": 2, "encryption": 2,
    "pass": 3, "authorization": 3, "private": 1, "access": 1, "client": 1, "api": 1, "key": 1, "salt": 1, "session": 1, "cookie": 1,
}
# Values that stand for a secret to be filled in.
PLACEHOLDERS = ("example", "changeme", "change_me", "placeholder", "your", "xxxx", "****", "todo", "none", "null", "redacted")
LEAST_SCORE = 5

# A name, and the sign after it if one follows. Every name is read once, so that a scan takes linear
# time. Between name and sign may stand the end of a subscript, and a type: after a colon, or as in Go.
# With a type, a bare value needs blanks around the sign: ``key: abc=def`` has no type.
ASSIGNMENT = re.compile(
    r"""(?ax)(?P<var>(?<=\bvar[ \t]))?(?<![\w$])(?P<name>[$@]?[A-Za-z_][\w.-]*+)
    (?P<sign>(?P<quote>["']?)(?:[ \t]*+\])?+(?:
        (?:
            [?!]?[ \t]*+:[ \t]*+(?:&(?:'\w++[ \t]++)?+(?:mut[ \t]++)?+|\*)*+[A-Za-z_](?:[\w.]|::)*+
            (?:[\[<][^\n=:;(){}]*+(?:::[^\n=:;(){}]*+)*+)?+[?!]?(?:[ \t]*+\|[ \t]*+[\w.\[\]]++)*+
            |[ \t]++(?:\*|\[\d*+\])*+(?:(?:string|byte|rune|any)\b|(?(var)[A-Za-z_][\w.]*+|(?!)))
        )[ \t]*+(?:(?<=[ \t])=(?=[ \t])|=(?=[ \t]*+[rbuf]{0,2}["']))
        |[ \t]*+(?::=|=>|=(?!=)|:(?![/:]))
    )[ \t]*+(?=["'`\w$+/{]))?"""
)
# Quoted once or three times, in backticks, or bare; the scheme of an authorization header is no part of it.
SCHEME = r"(?:(?i:bearer|basic)\x20++)?+"
VALUE = re.compile(
    rf"""(?ax)(?:[rbuf]{{0,2}}(?P<mark>\"{{3}}|'{{3}})(?P<block>[^"'\n]*+)(?P=mark)
    |[rbuf]{{0,2}}"{SCHEME}(?P<double>(?:[^"\\\n]|\\.)*)"|[rbuf]{{0,2}}'{SCHEME}(?P<single>(?:[^'\\\n]|\\.)*)'
    |`(?P<tick>[^`\n]*+)`|{SCHEME}\$?\{{?(?P<bare>[\w$+/.=~@%!^*-]+)\}}?)"""
)
KINDS_OF_VALUE = ("block", "double", "single", "tick", "bare")
# An attribute such as ``response.headers.get``, which is no literal.
ATTRIBUTE = re.compile(r"[a-z_]+(?:[A-Z][a-z]+)*(?:\.[a-z_]+(?:[A-Z][a-z]+)*)+")
JOIN = re.compile(r"[ \t]*\+[ \t]*(?=[\"'\w$])")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


def fixed_spans(text: str) -> Iterator[Span]:
    """Matches of the fixed patterns, each kind from left to right without overlaps."""
    for kind, pattern, group, least in FIXED:
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def sensitivity(name: str) -> int:
    """How much a name promises a secret: the sum over its parts, and over neighbours read as one."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return sum(SENSITIVE.get(p, 0) for p in chain(parts, map("".join, zip(parts, parts[1:]))))


def randomness(literal: str) -> int:
    """0 to 4: length, mixed kinds of characters, and entropy speak for a secret."""
    if len(literal) < 6 or any(p in literal.lower() for p in PLACEHOLDERS) or re.search(r"\s", literal):
        return 0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^A-Za-z0-9]"))
    return (n >= 8) + (kinds >= 2) + (kinds >= 3) + (entropy >= 3)


def named_spans(text: str) -> Iterator[Span]:
    """Literals that reach a sensitive name, directly or through other variables.

    Each assignment keeps its own literals and the assignments that it takes over, not copies of theirs,
    and is searched once for each higher weight; so long chains of sums take linear time and memory.
    """
    held: dict[str, int] = {}
    own: list[list[tuple[int, int]]] = []
    taken: list[list[int]] = []
    searched: list[int] = []
    found = set()
    for m in ASSIGNMENT.finditer(text):
        if m["sign"] is None or m["quote"] and text[m.start("name") - 1 : m.start("name")] != m["quote"]:
            continue
        literals: list[tuple[int, int]] = []
        others: list[int] = []
        at = m.end()
        while v := VALUE.match(text, at):
            kind = next(k for k in KINDS_OF_VALUE if v[k] is not None)
            if kind == "bare" and (known := held.get(v[kind].lstrip("$"))) is not None:
                others.append(known)
            elif kind != "bare" or not ATTRIBUTE.fullmatch(v[kind]):
                literals.append(v.span(kind))
            if not (more := JOIN.match(text, v.end())):
                break
            at = more.end()
        held[m["name"].lstrip("$@")] = len(own)
        own.append(literals)
        taken.append(others)
        searched.append(0)
        weight = sensitivity(m["name"])
        reached = [len(own) - 1] if weight >= 2 else []
        while reached:
            k = reached.pop()
            if searched[k] < weight:
                searched[k] = weight
                found.update(x for x in own[k] if (r := randomness(text[x[0] : x[1]])) and weight + r >= LEAST_SCORE)
                reached += taken[k]
    return ((NAMED, a, b) for a, b in sorted(found))


def secret_spans(text: str | None) -> list[Span]:
    """All spans by start, then kind; positions count characters and the end is exclusive."""
    if not text:
        return []
    spans = list(fixed_spans(text))
    if ":" in text or "=" in text:
        spans += named_spans(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@F.pandas_udf(SPANS)
def find_secrets(texts: pd.Series) -> pd.Series:
    """Kind, start and end of every secret in a text; none in a null or empty one."""
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)])


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with secrets in their text replaced by ``mark``; all else stays as it is."""

    @F.pandas_udf(T.StringType())
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, secret_spans(t), mark) if t else t)

    return docs.withColumn(text, redact(F.col(text)))


def secret_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of the documents in a struct ``row``, and ``spans``: the secrets in each text."""
    return docs.select(F.struct("*").alias("row"), find_secrets(F.col(text).cast("string")).alias("spans"))

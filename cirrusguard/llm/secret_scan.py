"""Find secrets in texts: three fixed credential shapes, and literals assigned to sensitively named targets.

The lexer reads assignments of source code and configuration files (``name = "literal"``, ``"name": literal``,
``name := a + b``) into pairs of a name and its literals.  Names that were assigned a literal earlier in the text are
constants: where another assignment refers to one, the constant's literals count for the new name as well.  A literal
is a secret if its most sensitive name, weighted by how random the literal looks, reaches the threshold.  Names may have any
length and any blanks and tabs around the operator, and the time grows with the text alone.

Positions are code points, ends are exclusive.  Null and empty texts have no spans.  Rows are scanned one by one, so repeated
rows and rows without an id change nothing.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6

# How strongly a part of a target's name suggests that its value is a secret.
NAME_WEIGHTS = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "apikey": 1.0,
                "token": 0.9, "credential": 0.9, "credentials": 0.9, "private": 0.8, "auth": 0.7, "bearer": 0.8,
                "key": 0.6, "signature": 0.6, "salt": 0.6}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your|dummy|x{4,}|\*{3,}|<[^<>]*>|\$\{")

OPERATOR = re.compile(r":=|=>|[:=]")
# The target before an operator, read backwards: blanks, a closing bracket or quote, then the name.
TARGET = re.compile(r"""[\x20\t]*+\]?["'`]?([A-Za-z0-9_.\-]*+)""")
NAME_WINDOW = 64        # characters read first; more if the target goes on
TERM = re.compile(r"""[\x20\t]*+(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([A-Za-z0-9_+/.=\-]+))[\x20\t]*+(\+?)""")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Literal(NamedTuple):
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    """``sources`` are the places of the assignments whose constants it refers to."""
    name: str
    literals: list[Literal]
    sources: list[int]


def shaped_secrets(text: str) -> Iterator[Span]:
    """Matches of the three fixed shapes, leftmost and without overlaps within a kind."""
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= SHORTEST_ASSIGNED:
                yield Span("assign", m.start(), m.end(), 1.0)
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield Span("access", m.start(), m.end(), 1.0)
    for m in HEX.finditer(text):
        yield Span("hex", m.start(), m.end(), 1.0)


def target_before(text: str, operator: int) -> str:
    """The name that the operator at a place assigns to; empty if there is none."""
    size = NAME_WINDOW
    while True:
        before = text[max(0, operator - size):operator][::-1]
        found = TARGET.match(before)
        if found.end() < len(before) or size >= operator:
            return found[1][::-1].lstrip("0123456789.-")
        size *= 4


def assignments(text: str) -> list[Assignment]:
    """The text's assignments in order."""
    found: list[Assignment] = []
    constants: dict[str, int] = {}
    at = 0
    while operator := OPERATOR.search(text, at):
        at = operator.end()
        name = target_before(text, operator.start())
        if not name:
            continue
        literals, sources, more = [], [], "+"
        while more and (term := TERM.match(text, at)):
            at, more = term.end(), term[4]
            if term[3] in constants:
                sources.append(constants[term[3]])
            else:
                kind = next(k for k in (1, 2, 3) if term[k] is not None)
                literals.append(Literal(term[kind], *term.span(kind)))
        if literals or sources:
            constants[name] = len(found)
            found.append(Assignment(name, literals, sources))
    return found


def weighted_literals(found: list[Assignment]) -> Iterator[tuple[Literal, float]]:
    """Each literal with the weight of the most sensitive name that it reaches through constants.

    Constants are assigned before they are used, so one pass from the end settles all weights."""
    weights = [name_weight(assignment.name) for assignment in found]
    for place in range(len(found) - 1, -1, -1):
        for source in found[place].sources:
            weights[source] = max(weights[source], weights[place])
        if weights[place]:
            yield from ((literal, weights[place]) for literal in found[place].literals)


def name_weight(name: str) -> float:
    """Weight of the most sensitive part of a name; parts end at ``_``, ``-``, ``.`` and camel-case humps."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower().replace("-", "_").replace(".", "_").split("_")
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max(NAME_WEIGHTS.get(part, 0.0) for part in parts + joined)


def randomness(literal: str) -> float:
    """0 for short, wordlike or placeholder literals, up to 1 for long ones of many different characters."""
    if len(literal) < 8 or PLACEHOLDER.search(literal):
        return 0.0
    counts = Counter(literal)
    size = len(literal)
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    return min(1.0, entropy / 3) * (1.0 if re.search(r"[0-9]", literal) else 0.7)


def _encloses(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the sorted spans, which don't overlap, holds the given one."""
    at = bisect.bisect(spans, (start, math.inf)) - 1
    return at >= 0 and end <= spans[at][1]


def find_spans(text: str | None, threshold: float = 0.6) -> list[Span]:
    """All secrets of a text, by start and then by kind.  A literal inside a span of a fixed shape is not repeated."""
    if not text:
        return []
    spans = list(shaped_secrets(text))
    if ":" in text or "=" in text:
        taken = {kind: sorted((s.start, s.end) for s in spans if s.kind == kind) for kind in KINDS}
        for (value, start, end), weight in weighted_literals(assignments(text)):
            score = weight * randomness(value)
            if score >= threshold and not any(_encloses(known, start, end) for known in taken.values()):
                spans.append(Span("literal", start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def scan_secrets(docs: DataFrame, text_col: str = "text", threshold: float = 0.6) -> DataFrame:
    """``docs`` with a column ``secrets``: the spans found in the whole text (replaces a column of that name)."""
    @F.pandas_udf(SPANS)
    def spans_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [span._asdict() for span in find_spans(text, threshold)])

    return docs.withColumn("secrets", spans_of(F.col(text_col)))


def mask(text: str | None, filler: str = "[secret]", threshold: float = 0.6) -> str | None:
    """The text with every secret replaced; an assignment keeps its name and loses its value."""
    if not text:
        return text
    out, at = [], 0
    for span in find_spans(text, threshold):
        start = ASSIGN.match(text, span.start).start(2) if span.kind == "assign" else span.start
        if span.end > at:
            if start >= at:
                out += [text[at:start], filler]
            at = span.end
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in ``text_col`` masked; every row and column stays."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask)

    return docs.withColumn(text_col, masked(F.col(text_col)))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each fixed shape and of assigned literals, all spans as text, and a fingerprint of the
    fixed shapes' spans, so that two scans can be compared without storing the secrets."""
    found = scan_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

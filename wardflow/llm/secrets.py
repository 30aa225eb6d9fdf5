"""Finding credentials in text.

One pass of an Aho-Corasick automaton over a document finds the few places
where a keyword of some credential format occurs; a regular expression is then
tried at those places only, anchored at the keyword.  Formats that carry a
checksum of their own are accepted only when it holds, which rules out
look-alikes.  Runs of hexadecimal digits have no keyword: every run of 32
covers four neighbouring characters of the text read at every eighth
character, so that much shorter string is searched first.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
MASK = "[SECRET]"

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked_token")

HEX_LENGTH = 32
HEX_STEP = 8
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Format(NamedTuple):
    """A credential format: where to look, what must match there, what must hold."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: object


def _checksum_holds(match: re.Match) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the 30 before them."""
    body, stated = match[1][:30], match[1][30:]
    crc, digits = zlib.crc32(body.encode("latin-1")), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits == stated


FORMATS = (
    Format("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
           re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII),
           lambda m: len(m[2]) >= 8),
    Format("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Format("checked_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
           re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checksum_holds),
)
HEX_RUN = re.compile("[0-9a-f]+")
HEX_HINT = re.compile(f"[0-9a-f]{{{HEX_LENGTH // HEX_STEP},}}")


@cache
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, form in enumerate(FORMATS):
        for word in form.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def _hex_runs(data: str) -> Iterator[Span]:
    end = 0
    for hint in HEX_HINT.finditer(data[::HEX_STEP]):
        for start in range(hint.start() * HEX_STEP, hint.end() * HEX_STEP, HEX_STEP):
            if start < end:
                continue  # within the run before
            end = HEX_RUN.match(data, start).end()
            while start and data[start - 1] in "0123456789abcdef":
                start -= 1
            if end - start >= HEX_LENGTH:
                yield Span("hex", start, end)


def find_spans(text: str | None) -> list[Span]:
    """All credentials of one text, by start and then in the order of ``KINDS``.

    Offsets count code points and the end is exclusive.  Matches of one format
    do not overlap: the leftmost wins, and a match that fails its condition
    still takes up its characters.  A missing text holds nothing.
    """
    if not text:
        return []
    # Every pattern is ASCII, so the search runs over the UTF-8 bytes, one character each.
    raw = text.encode("utf-8", "surrogatepass")
    data = raw.decode("latin-1")
    found, reached = list(_hex_runs(data)), [0] * len(FORMATS)
    hits = [(last - length + 1, number)
            for last, (number, length) in _automaton().iter(raw.lower().decode("latin-1"))]
    for start, number in sorted(hits):
        form = FORMATS[number]
        if start >= reached[number] and (match := form.pattern.match(data, start)):
            reached[number] = match.end()
            if form.holds(match):
                found.append(Span(form.kind, *match.span()))
    found.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
    return found if len(raw) == len(text) else _in_code_points(raw, found)


def _in_code_points(raw: bytes, spans: list[Span]) -> list[Span]:
    at, seen, points = 0, 0, {}
    for offset in sorted({s.start for s in spans} | {s.end for s in spans}):
        seen += len(raw[at:offset].decode("utf-8", "surrogatepass"))
        at, points[offset] = offset, seen
    return [Span(s.kind, points[s.start], points[s.end]) for s in spans]


def mask_text(text: str | None) -> str | None:
    """The text with every credential, or run of overlapping ones, replaced by ``MASK``."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], MASK]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    """The credentials of each text as an array of (kind, start, end)."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        return pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)

    return spans(text)


def mask_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the credentials in its texts masked; all rows and columns stay."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask_text(t.as_py()) for t in texts], pa.string())

    return documents.withColumn(text_column, masked(F.col(text_column)))


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Counts and positions of the credentials in each document's whole text.

    One row per input row, repeated and null ids included; null and empty
    texts give zero counts and empty lists.  Other columns are not read.
    """
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(
        F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "checked_token")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read_corpus_table(spark, data_dir, "documents"))

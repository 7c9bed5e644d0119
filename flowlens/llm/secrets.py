"""Finding secrets: fixed patterns, and strings that do not compress.

Credentials are random, code and prose are not.  A mixed letter-and-digit
string near a sensitive word is compressed by zstandard together with the text
around it, primed with a dictionary of common identifiers; the bytes it adds,
per character, are its *novelty*.  Strings at or above ``NOVELTY`` are reported
beside the pattern matches.
"""

from __future__ import annotations

import builtins
import keyword
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from flowlens.llm.batches import SPANS_TYPE, Spans, map_batches, slices

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

DIGIT = re.compile(r"[0-9]")
TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: "=" belongs to a string only as padding at its end; before a value it parts the value from its name.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]*+(?:=++(?![A-Za-z0-9+/_-]))?")
LETTER = re.compile(r"[A-Za-z]")
#: Words that make the text around a string sensitive.
SENSITIVE = re.compile(
    r"passw|secret|token|key|auth|credential|bearer|private|session|cookie|signature|login", re.IGNORECASE | re.ASCII
)
CONTEXT_CHARS = 64
MIN_CHARS = 16
#: Added compressed bytes per character: random hexadecimal text needs 0.5, base 64 text 0.75, words about 0.3.
NOVELTY = 0.5

#: Words common in configuration files and request headers, beside the identifiers of the language itself.
CONFIG_WORDS = """access account address application authorization basic bearer bucket cache certificate client config
connection content cookie credentials database default description development domain email enabled endpoint
environment example expires false header hostname https identifier import language length license localhost login
message method metadata module null number options organization package parameter password path permission port
private production profile project protocol provider public region release repository request resource response
return role schema secret security server service session signature source staging status storage string
subscription system table target template tenant testing timeout timestamp token true type update username value
version warning website""".split()


def identifier_dictionary() -> bytes:
    """Raw-content dictionary: keywords and built-in names of Python, then configuration words."""
    names = [*keyword.kwlist, *(n for n in dir(builtins) if not n.startswith("_")), *CONFIG_WORDS]
    return " ".join(names).encode()


class Novelty:
    """Marginal compressed size of a string after the text around it."""

    def __init__(self, dictionary: bytes) -> None:
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=6)
        self.compressor = zstandard.ZstdCompressor(dict_data=primed, write_checksum=False, write_content_size=False)

    def size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode()))

    def __call__(self, text: str, start: int, end: int) -> float:
        around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        return max(0, self.size(around + text[start:end]) - self.size(around)) / (end - start)


def _pattern_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    if ASSIGN_WORDS.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def _candidates(text: str):
    """Strings of ``TOKEN_CHARS`` that hold a digit and a letter, in a sensitive context."""
    done = 0
    while digit := DIGIT.search(text, done):
        at, width = digit.start(), 64
        while True:  # walk left to the start of the string, in growing steps
            left = text[max(done, at - width) : at]
            start = at - len(left) + len(left.rstrip(TOKEN_CHARS))
            if len(left) < width or start > at - len(left):
                break
            width *= 4
        done = end = TOKEN.match(text, at).end()
        if end - start >= MIN_CHARS and LETTER.search(text, start, end):
            before = max(0, start - CONTEXT_CHARS)
            if SENSITIVE.search(text, before, start) or SENSITIVE.search(text, end, end + CONTEXT_CHARS // 2):
                yield start, end


def find(text: str, novelty: Novelty) -> list[tuple[str, int, int, float]]:
    """All spans of one text as (kind, start, end, novelty), by start and kind."""
    patterns = sorted(_pattern_spans(text), key=lambda s: s[1])
    spans = [(kind, start, end, novelty(text, start, end)) for kind, start, end in patterns]
    starts = [start for _, start, _ in patterns]
    reach = list(accumulate((end for *_, end in patterns), max))
    for start, end in _candidates(text):
        before = bisect_left(starts, end)  # patterns that start before this string ends
        if (not before or reach[before - 1] <= start) and (score := novelty(text, start, end)) >= NOVELTY:
            spans.append(("novel", start, end, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: every span (kind, start, end in code points,
    end exclusive, score = novelty) of every whole text.

    One row per input row, repeated rows included; a null or empty text has an
    empty list, a null ``doc_id`` is carried along, other columns are ignored.
    """
    dictionary = identifier_dictionary()

    def run(batches):
        novelty = Novelty(dictionary)
        for part, texts in slices(batches):
            spans = Spans()
            for text in texts:
                spans.add(find(text, novelty))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), spans.column()], names=["doc_id", "secrets"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id bigint, secrets {SPANS_TYPE}")

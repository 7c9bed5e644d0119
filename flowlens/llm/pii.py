"""Personal data: patterns propose spans, checksums confirm them, context weighs them.

E-mail and IP addresses, payment cards (Luhn) and international phone numbers
are always reported.  IBANs (mod 97) and numbers written without a country
prefix are reported when checksum and nearby words lift their score to
``LEAST_SCORE``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowlens.llm.batches import SPANS_TYPE, Spans, map_batches, slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "local_phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
#: Characters of an IBAN by country, so that a word after the number is not taken for its end.
IBAN_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_REST = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]){{{chars - 4}}}(?![A-Za-z0-9])")
    for chars, countries in IBAN_CHARS.items()
    for country in countries.split()
}
#: Countries without a known length: as far as the characters go.
IBAN_OTHER = re.compile(r"(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![0-9])")

#: Words near a span that make its kind more likely.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|master|credit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|\btel|mobil|fax|whatsapp", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
CONTEXT_CHARS = 40
#: Score from the pattern and its check alone; a context word adds ``CONTEXT_SCORE``.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_SCORE, LEAST_SCORE = 0.2, 0.6


def luhn(number: str) -> bool:
    """Checksum of card numbers: from the right, every second digit doubled."""
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def mod97(iban: str) -> bool:
    """Checksum of IBANs: letters as 10 to 35, the first four characters last."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """An e-mail address runs from the first character of its local part, found leftwards from the @."""
    done, at = 0, text.find("@")
    while at >= 0:
        width = 64
        while True:
            left = text[max(done, at - width) : at]
            size = len(left) - len(left.rstrip(LOCAL_PART))
            if size < len(left) or len(left) < width:
                break
            width *= 4
        if size and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield at - size, done
        at = text.find("@", max(done, at + 1))


def _ibans(text: str):
    """Account numbers of their country's length that pass the checksum."""
    done = 0
    for m in IBAN.finditer(text):
        rest = IBAN_REST.get(m[1], IBAN_OTHER).match(text, m.end()) if m.start() >= done else None
        if rest and mod97((m[0] + rest[0]).replace(" ", "")):
            done = rest.end()
            yield m.start(), done


def _pattern_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start) or CONTEXT[kind].search(text, end, end + CONTEXT_CHARS)
    return round(SCORES[kind] + CONTEXT_SCORE * bool(near), 3)


def find(text: str) -> list[tuple[str, int, int, float]]:
    """All spans of one text as (kind, start, end, score), by start and kind."""
    patterns = sorted(_pattern_spans(text), key=lambda s: s[1])
    spans = [(kind, start, end, _score(text, kind, start, end)) for kind, start, end in patterns]
    starts, reach = [start for _, start, _ in patterns], list(accumulate((end for *_, end in patterns), max))
    more = [("iban", *span) for span in _ibans(text)]
    more += [("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12]
    for kind, start, end in more:
        before = bisect_left(starts, end)
        if (not before or reach[before - 1] <= start) and (score := _score(text, kind, start, end)) >= LEAST_SCORE:
            spans.append((kind, start, end, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end, _ in find(text):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``personal_data``: every span (kind, start, end in code
    points, end exclusive, score) of every whole text.

    One row per input row; a null or empty text has an empty list, a null
    ``doc_id`` is carried along, other columns are ignored.
    """

    def run(batches):
        for part, texts in slices(batches):
            spans = Spans()
            for text in texts:
                spans.add(find(text))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), spans.column()], names=["doc_id", "personal_data"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id bigint, personal_data {SPANS_TYPE}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text`` and ``n_chars``
    counted anew where both are known; nulls stay null, other columns pass."""
    names = docs.columns

    def run(batches):
        for part, texts in slices(batches):
            clean = pa.array([redact(t) for t in texts])
            known = part.column("text").is_valid()
            columns = {n: part.column(n) for n in names}
            columns["text"] = pc.if_else(known, clean, None)
            if "n_chars" in columns:
                counted = pc.and_(known, columns["n_chars"].is_valid())
                length = pc.utf8_length(clean).cast(columns["n_chars"].type)
                columns["n_chars"] = pc.if_else(counted, length, columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return map_batches(docs, run, docs.schema)

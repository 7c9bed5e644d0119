"""Conversation repair against a search over all edits; the turns are made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

from flowlens.llm import dialogues

WELL_FORMED = re.compile("(s?(ua)+)?")
KINDS = [(initial, fault) for initial in "suax" for fault in ("", "blank", "duplicate", "truncated")]


def cheapest(turns):
    """The cheapest edits found by a plain table over turns and role texts, compared as whole strings."""
    allowed = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def with_inserts(best):
        for _ in range(3):
            for (old, new) in allowed:
                if new != "s" and old in best:
                    offer = (best[old][0] + 2, best[old][1] + "I")
                    best[new] = min(best.get(new, offer), offer)
        return best

    best = with_inserts({"": (0, "")})
    for initial, fault in turns:
        after = {}
        for old, (cost, edits) in best.items():
            offers = [(old, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                offers += [(new, cost + extra + (0 if new == initial else 2), "K" if new == initial else "R")
                           for start, new in allowed if start == old and (new == initial or new != "s")]
            for new, total, edit in offers:
                offer = (total, edits + edit)
                after[new] = min(after.get(new, offer), offer)
        best = with_inserts(after)
    return min(best[state] for state in ("", "a") if state in best)


def test_repairs_are_the_cheapest_and_first_in_order(monkeypatch):
    draw = random.Random(5)
    cases = [[draw.choice(KINDS) for _ in range(draw.randrange(0, 12))] for _ in range(3_000)]
    expected = [cheapest(case) for case in cases]
    assert [dialogues.lightest_repair(case) for case in cases] == expected
    monkeypatch.setattr(dialogues, "BLOCK", 3)
    assert [dialogues.lightest_repair(case) for case in cases] == expected


def plain_report(turns):
    """The report of one conversation's (turn, role, text) rows."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, marked = set(), []
    for _, role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role[:1], fault))
    cost, audit = cheapest(marked)
    repaired, left = [], iter(turns)
    for edit in audit:
        _, role, text = ("", "", "") if edit == "I" else next(left)
        if edit != "D":
            if edit != "K":
                role = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
            repaired.append((role, text))
    assert WELL_FORMED.fullmatch("".join(role[0] for role, _ in repaired))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [initial for initial, _ in marked]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    faults = [sum(f == name for _, f in marked) for name in dialogues.FAULTS]
    joined = "\n".join(f"{role}:{text}" for role, text in repaired)
    return gaps, *faults, illegal, cost, audit, hashlib.sha256(joined.encode()).hexdigest()


def test_reports_equal_a_plain_version(spark):
    draw = random.Random(9)
    texts = ["Hello there.", "Why?", "cut off", "", " \n", "done!\x0b ", "Ünïcode。", None, "Hello there.", "a. b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = [
        (conversation, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts), 3, "x")
        for conversation in range(150)
        for _ in range(draw.randrange(1, 14))
    ]
    rows += [(900, turn, "user" if turn % 2 else "assistant", f"{turn}.", 1, "y") for turn in range(2_500)]
    rows += [(901, 1, "user", "x" * 300_000, 1, "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int, fault string")
    expected = defaultdict(list)
    for conversation, *turn, _, _ in rows:
        expected[conversation].append(turn)
    found = {r[0]: tuple(r)[1:] for r in dialogues.report_repairs(turns.repartition(4)).collect()}
    assert found == {conversation: plain_report(group) for conversation, group in expected.items()}

    repaired = defaultdict(list)
    for row in dialogues.repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired[row.conv_id].append(f"{row.role}:{row.text}")
    nothing = hashlib.sha256(b"").hexdigest()
    for conversation, report in found.items():
        joined = "\n".join(repaired[conversation])
        assert report[-1] == (hashlib.sha256(joined.encode()).hexdigest() if joined else nothing)
    assert dialogues.report_repairs(turns.limit(0)).collect() == []

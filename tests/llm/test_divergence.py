"""Source audits against a plain count over made-up documents."""

import random
import re
from collections import Counter, defaultdict

from flowlens.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_audit(rows, top=200):
    """The audit of (text, lang, source) rows, term by term."""
    counts, documents, groups = defaultdict(Counter), defaultdict(set), set()
    for number, (text, lang, source) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        for term in TERM.findall((text or "").translate(CAPITALS)):
            counts[lang, source][term] += 1
            documents[lang, term].add(number)
    result = []
    for lang in {g[0] for g in groups}:
        kept = [t for (of, t), found in documents.items() if of == lang and len(found) >= 3]
        sources = [s for of, s in groups if of == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            def gap(t, q):
                return (own[s][t] - q[t]) ** 2 // q[t]

            pairs = [(-sum(gap(t, own[o]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(t, whole), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def frame(spark, rows):
    """Documents with columns named like internal ones."""
    wide = [(i, *row, 7, "x") for i, row in enumerate(rows)]
    return spark.createDataFrame(wide, "doc_id bigint, text string, lang string, source string, value int, term string")


def audit(docs, **options):
    return sorted(tuple(r) for r in divergence.audit_sources(docs, **options).collect())


def made_rows(seed, n):
    draw = random.Random(seed)
    words = ["river", "River,", "(river)", "stone-river", "É", "é,", "straße", "Hill", "hill.", "a-a", "x1y", "123", "--", "世界", "\x1codd", "no break"]
    words += [f"word{draw.choice('abcdefghij')}{draw.choice('abcdefghij')}" for _ in range(60)]
    return [
        (
            None if draw.random() < 0.05 else draw.choice([" ", "\n", "\t "]).join(draw.choices(words, k=draw.randrange(0, 30))),
            draw.choice(["en", "en", "en", "de", None, ""]),
            draw.choice(["a", "a", "a", "b", "c", "é", None]),
        )
        for _ in range(n)
    ]


def test_audit_equals_a_plain_count(spark):
    rows = made_rows(1, 400)
    rows += [rows[0]] * 5 + [("", "fr", "only"), (None, "it", "p"), ("one two", "it", "q")]
    assert audit(frame(spark, rows).repartition(5)) == plain_audit(rows)


def test_small_gatherings_give_the_same_counts(spark, monkeypatch):
    rows = made_rows(2, 200)
    monkeypatch.setattr(divergence, "GATHERED_COUNTS", 50)
    monkeypatch.setattr(divergence, "TABLE_CELLS", 7)
    batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batches)
    spark.conf.set(batches, 9)
    try:
        assert audit(frame(spark, rows), top_terms=4) == plain_audit(rows, top=4)
    finally:
        spark.conf.set(batches, before)


def test_no_documents_and_one_long_text(spark, make_docs, odd_texts):
    assert audit(frame(spark, [])) == []
    found = audit(make_docs(odd_texts * 3))
    assert found == []
    assert divergence.count_terms(make_docs(odd_texts), divergence.language_sources(make_docs(odd_texts))).count() > 0


def test_shares_are_exact_beyond_64_bit_products():
    import numpy as np

    counts, total = np.array([0, 5, 3 * 10**14]), 4 * 10**14
    assert divergence._shares(counts, total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts.tolist()]

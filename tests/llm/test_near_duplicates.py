"""Near-duplicate groups, components and repeated passages against brute force."""

import random

import numpy as np
import xxhash
from flowlens.llm import passages, simhash
from flowlens.llm.components import connected_components

from .conftest import prose


def plain_fingerprint(text):
    raw = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    if not raw:
        return 0
    shingles = [b" ".join(raw[i : i + 4]) for i in range(max(1, len(raw) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(make_docs, odd_texts):
    draw = random.Random(3)
    texts = list(odd_texts)
    for seed in range(12):
        words = prose(seed, 300).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.drop_near_duplicates(make_docs(texts).union(make_docs(texts[:20]))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected.values()))


def test_all_flips_of_up_to_four_bits_share_a_key():
    draw = random.Random(1)
    golay = simhash.Golay()
    for _ in range(3000):
        x = draw.getrandbits(64)
        y = x
        for bit in draw.sample(range(64), 4):
            y ^= 1 << bit
        pair = np.array([x, y], np.uint64).view(np.int64)
        left, rows = simhash._keys(pair, golay, True)
        right, others = simhash._keys(pair, golay, False)
        assert set(left[rows == 0]) & set(right[others == 1])


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (61, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {61: 61, 200: 61}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_shared_passages_are_found_and_clean_documents_are_not(make_docs, odd_texts):
    shared = prose(77, 51)
    texts = [f"{prose(200 + i, 40 + 9 * i)} {shared} {prose(300 + i, 70)}" for i in range(6)]
    edited = " ".join(w if i != 1 else "edited" for i, w in enumerate(prose(500, 400).split()))
    texts += [prose(400 + i, 300) for i in range(6)] + [prose(500, 400), edited]
    rows = passages.repeated_passages(make_docs(texts).union(make_docs(odd_texts, 100))).collect()
    assert {r.doc_id for r in rows} == {*range(6), 12, 13, 109, 110}
    assert len({r.component_id for r in rows if r.doc_id < 6}) >= 1
    first = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.removed == (r.component_id in first)
        first.setdefault(r.component_id, r)


def test_similar_paragraphs_are_linked(make_docs):
    """Exact Jaccard of the shingles decides: one changed word at the edge of a paragraph still links it."""
    hashes = passages.WordHashes()
    words = prose(9, 20).split()
    a, b = (passages.Cut(" ".join(w), hashes).own_shingles()[0].tolist() for w in (words, [*words[:-1], "other"]))
    assert len(set(a) & set(b)) == 15
    rows = passages.repeated_passages(make_docs([" ".join(words), " ".join([*words[:-1], "other"])])).collect()
    assert len(rows) == 2 and len({r.component_id for r in rows}) == 1


def test_whole_paragraphs_with_a_changed_word_are_linked(make_docs):
    """One word in the middle leaves 60 words at Jaccard 0.84; the text around is new, in lines or in wrapped blocks."""
    texts, wrapped = [], []
    for i in range(40):
        words = prose(1000 + i, 60).split()
        for n, copy in enumerate((words, [*words[:30], "changed", *words[31:]])):
            before, after = prose(2000 + 2 * i + n, 30), prose(3000 + 2 * i + n, 30)
            texts.append("\n".join([before, " ".join(copy), after]))
            wrapped.append("\n\n".join([before, "\n".join(" ".join(copy[k : k + 10]) for k in range(0, 60, 10)), after]))
    for made in (texts, wrapped):
        rows = passages.repeated_passages(make_docs(made)).where("start <= 30 and start + n_words >= 90").collect()
        groups = [{r.component_id for r in rows if r.doc_id == i} for i in range(80)]
        assert sum(bool(groups[2 * i] & groups[2 * i + 1]) for i in range(40)) >= 38
        assert all(r.removed == r.doc_id % 2 for r in rows)


def test_repeated_short_lines_are_found(make_docs):
    texts = [f"{prose(4000 + i, 90)}\n{prose(5000 + i // 2, 30)}\n{prose(6000 + i, 90)}" for i in range(60)]
    rows = passages.repeated_passages(make_docs(texts)).where("start <= 90 and start + n_words >= 120").collect()
    assert {r.doc_id for r in rows} == set(range(60))


def test_all_words_of_a_repeated_passage_are_reported(make_docs):
    """Passages inside longer lines, at the start and at the end of a text."""
    texts, expected = [], {}
    for i, (size, before, after) in enumerate([(51, 40, 33), (100, 25, 60), (300, 70, 45), (120, 0, 50), (120, 50, 0)]):
        shared = prose(7000 + i, size)
        for n in (0, 1):
            texts.append(" ".join(filter(None, [prose(7100 + 2 * i + n, before), f"left{n}" * (before > 0), shared, f"right{n}" * (after > 0), prose(7200 + 2 * i + n, after)])))
        start = before + (before > 0)
        expected[2 * i + 1] = set(range(start, start + size))
    covered = {}
    for r in passages.repeated_passages(make_docs(texts)).where("removed").collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.n_words))
    assert covered == expected


def test_links_equal_brute_force(spark):
    """Sets of shingles in crowded buckets: near copies, chains and strangers beside an unrelated lowest one."""
    draw = random.Random(8)
    sets = {0: set(range(900, 930))}
    for group in range(6):
        base = list(range(40 * group, 40 * group + 30))
        for _ in range(12):
            base = [draw.randrange(1000, 9000) if draw.random() < 0.06 else v for v in base]
            sets[len(sets)] = set(base)
    members = [(bucket, node) for bucket in range(4) for node in sets if node == 0 or draw.random() < 0.7]
    together = {(a, b) for k in range(4) for i, a in members if i == k for j, b in members if j == k}
    linked = lambda a, b: (a, b) in together and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    edges = passages._links(
        spark.createDataFrame(members, "bucket bigint, content bigint"),
        spark.createDataFrame([(n, sorted(s)) for n, s in sets.items()], "content bigint, shingles array<int>"),
    )
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert {n: roots.get(n, n) for n in sets} == plain_components(list(sets), linked)


def test_near_copies_beside_strangers_cost_one_link_each(spark):
    """The lowest and the highest paragraph of the bucket resemble no other."""
    sets = {n: [*range(n % 30), 1000 + n, *range(n % 30 + 1, 30)] for n in range(1, 61)}
    sets |= {0: list(range(2000, 2030)), 61: list(range(3000, 3030))}
    edges = passages._links(
        spark.createDataFrame([(7, n) for n in sets], "bucket bigint, content bigint"),
        spark.createDataFrame(list(sets.items()), "content bigint, shingles array<int>"),
    )
    assert edges.count() < 2 * len(sets)
    assert {r.node: r.root for r in connected_components(edges).collect()} == dict.fromkeys(range(1, 61), 1)


def test_keys_of_many_fingerprints_are_not_broadcast(spark):
    values = spark.range(1000).selectExpr("xxhash64(id) as fingerprint")
    plan = simhash.near_fingerprints(values)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_named_without_a_broadcast(spark, make_docs):
    docs = make_docs([prose(seed, 30) for seed in range(20)])
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

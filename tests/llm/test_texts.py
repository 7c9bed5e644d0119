"""Languages, licences and benchmark leaks."""

import re
import timeit

import numpy as np
from flowlens.llm import language, leaks, licenses, quality

from .conftest import prose, vocabulary


def test_languages_on_held_out_texts(make_docs, odd_texts):
    model = vocabulary(language.VOCABULARY)
    train = make_docs([prose(i, 60) for i in range(40)]).union(make_docs([prose(i, 60, "de") for i in range(40)], 40, "de"))
    languages, probabilities = language.learn(language.training_part(train.union(make_docs(odd_texts, 900, None))), model)
    assert languages == ["de", "en"] and np.allclose(probabilities.sum(axis=0), 1)
    test = make_docs([prose(900 + i, 8, "de" if i % 2 else "en") for i in range(60)] + odd_texts)
    rows = language.identify_language(test, languages, probabilities, model).collect()
    right = sum(r.lang_pred == ("de" if r.doc_id % 2 else "en") for r in rows if r.doc_id < 60)
    assert right >= 57 and all(0 <= r.score <= 1 for r in rows)
    assert [r.lang_pred for r in sorted(rows, key=lambda r: r.doc_id)[60:63]] == ["und"] * 3
    nothing, table = language.learn(train.limit(0), model)
    assert {r.lang_pred for r in language.identify_language(test, nothing, table, model).collect()} == {"und"}


def test_number_signs_are_no_letters():
    assert language.LETTERS.findall("½ ² ① Ⅷ 12 _ x2y ªé世") == ["x", "y", "ªé世"]


def test_finding_letters_takes_little_longer_than_finding_words():
    text = prose(3, 20_000)
    took = lambda pattern: min(timeit.repeat(lambda: pattern.findall(text), number=1, repeat=7))
    assert took(language.LETTERS) < 5 * took(re.compile(r"\w+"))


def test_forward_algorithm_sums_all_segmentations():
    model = vocabulary(language.VOCABULARY)
    draw = np.random.default_rng(2)
    scorer = language.ForwardScorer(model, draw.random((32000, 2)) / 32000)

    def total(text, lang):
        if not text:
            return 1.0
        first = [(n, scorer.pieces.get(text[:n])) for n in range(1, len(text) + 1)]
        steps = [(n, scorer.probabilities[p, lang] if p is not None else language.UNKNOWN) for n, p in first if p is not None or n == 1]
        return sum(p * total(text[n:], lang) for n, p in steps)

    words = ["stone", "ße", "ǆa", "a"]
    expected = np.log([[total("▁" + w, lang) for lang in (0, 1)] for w in words])
    assert np.allclose(scorer.score(words), expected)


def test_licences(make_docs, odd_texts):
    two_clauses = [licenses.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")]
    wrapped = licenses.SENTENCES["gpl-redistribute-3"].replace(" gnu", "\nGNU")
    texts = [
        "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore", "x.*** \nReleased under the MIT License.", "MIT license plates",
        ". ".join(two_clauses), ". ".join([*two_clauses, licenses.SENTENCES["bsd-names"]]), ". ".join(reversed(two_clauses)), f"Note: {wrapped}.",
        "Licensed under CC BY-NC 4.0.",
    ]
    found = {r.doc_id: r.license for r in licenses.find_licenses(make_docs(texts + odd_texts)).collect()}
    assert found == {0: "Apache-2.0", 1: "MIT", 3: "BSD-2-Clause", 4: "BSD-3-Clause", 6: "GPL-3.0-or-later", 7: "CC-BY-NC-4.0"}
    plan = licenses.find_licenses(make_docs(texts))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


#: Licences as their publishers word them, with the layout of file headers.
LICENCE_TEXTS = [
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("GPL-2.0-or-later", """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("Apache-2.0", """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License."""),
    ("MIT", "This project is released under the MIT License."),
    ("MIT", """/*
 * Copyright (c) 2020 A. Writer
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 */"""),
    ("ISC", """Copyright (c) 2020 A. Writer
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "All pictures are licensed under CC BY 4.0 unless noted."),
    ("CC-BY-SA-4.0", "The text is licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "The text is licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    ("GPL-3.0-or-later", "# SPDX-License-Identifier: GPL-3.0-or-later"),
    ("Apache-2.0", "Apache License\n   Version 2.0, January 2004"),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""),
    ("LGPL-3.0-or-later", """you can redistribute it and/or modify it under the terms of the GNU Lesser General
Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version."""),
    ("AGPL-3.0-or-later", """you can redistribute it and/or modify it under the terms of the GNU Affero General
Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at a public address."""),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
LICENCE_TEXTS.append(("BSD-2-Clause", next(t for n, t in LICENCE_TEXTS if n == "BSD-3-Clause").split("3. ")[0]))


def test_licences_in_their_original_wording(make_docs):
    found = licenses.find_licenses(make_docs([text for _, text in LICENCE_TEXTS])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(LICENCE_TEXTS)]
    assert {name for name, _ in LICENCE_TEXTS} == {name for name, _ in licenses.RULES}


def test_a_text_of_many_notices_takes_one_walk(make_docs):
    notice = next(t for n, t in LICENCE_TEXTS if n == "BSD-2-Clause")
    found = licenses.find_licenses(make_docs(["\n\n".join([notice] * 10_000)])).collect()
    assert [(r.license, len(r.sentences)) for r in found] == [("BSD-2-Clause", 30_000)]


def test_every_licence_sentence_can_pass_the_first_look_and_serves_a_known_rule():
    assert all(any(stem in s for stem in licenses.STEMS) for s in licenses.SENTENCES.values())
    assert {s for _, rule in licenses.RULES for s in rule} == set(licenses.SENTENCES)


def test_leaks(spark, make_docs, odd_texts, monkeypatch):
    items = [(i, f"{prose(700 + i, 25 + i)}? {prose(800 + i, 6)}.") for i in range(30)]
    items += [(50, None), (51, ""), (52, "?!"), (None, prose(850, 30))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    question_only = items[3][1].split("?")[0]
    texts = [f"{prose(i, 200)} {items[i][1].upper()} {prose(i + 50, 90)}" for i in range(20)]
    texts += [prose(60 + i, 300) for i in range(10)] + [f"{prose(1, 100)} {question_only} {prose(4, 100)}", items[5][1]] + odd_texts
    expected = {(i, i) for i in range(20)} | {(31, 5)}
    found = leaks.find_leaks(make_docs(texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and all(r.question_overlap == 1 for r in found)
    monkeypatch.setattr(leaks, "INDEX_ITEMS", 7)
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(make_docs(texts), bench).collect()} == expected
    kept = leaks.drop_leaking_documents(make_docs(texts), bench)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert leaks.find_leaks(make_docs(texts), bench.limit(0)).count() == 0


def test_retrieval_equals_scoring_every_item():
    items = [(i, prose(i, 20 + i % 7)) for i in range(60)]
    index = leaks.ItemIndex(items)
    weights = np.zeros((len(index.terms), 60))
    for term in range(len(index.terms)):
        for entry in range(index.term_start[term], index.term_start[term + 1]):
            part = slice(index.entry_start[entry], index.entry_start[entry] + index.entry_size[entry])
            weights[term, index.items[part]] = index.weights[part]
    assert np.allclose(weights.sum(axis=0), 1)
    for i in range(60):
        words = (items[i][1] + " " + items[(i * 7) % 60][1]).split()[: 20 + i]
        terms = np.unique([index.terms[w.encode()] for w in words])
        _, hits, scores = index.search(np.zeros(len(terms), np.int64), terms)
        full = weights[terms].sum(axis=0)
        assert hits.tolist() == np.flatnonzero(full >= leaks.LEAST_SCORE - 1e-9).tolist()
        assert np.allclose(scores, full[hits])


def test_repeated_words_with_small_and_large_word_numbers():
    draw = np.random.default_rng(5)
    for _ in range(50):
        words = draw.integers(0, 4, draw.integers(0, 40))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        for numbers in (words, words + (1 << 21), words * 500_000_000):
            assert quality.repeated_words(numbers.astype(np.int64)) == len(covered)

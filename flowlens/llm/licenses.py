"""Recognising licences by their sentences.

A text is normalised to lower-case words of letters and digits, so line breaks,
comment marks and punctuation make no difference.  Known licence sentences,
wherever they stand between word boundaries, become identifiers; a licence is
recognised when its rule's identifiers occur in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and the notices that refer to them, normalised, by identifier.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-comply": "you may not use this file except in compliance with the license",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-include": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-notice-later": "this work is licensed under the gnu general public license version 3 or later",
    "gpl3-notice-any-later": "this work is licensed under the gnu general public license version 3 or any later version",
    "gpl3-notice-option": "this work is licensed under the gnu general public license version 3 or at your option any later version",
    "gpl-redistribute-3": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-redistribute-2": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "mit-title": "the mit license mit",
    "apache-title": "apache license version 2 0 january 2004",
    "lgpl-redistribute-2": "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl-redistribute-3": "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-redistribute": "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "epl-notice": "made available under the terms of the eclipse public license 2 0",
    "epl-notice-v": "made available under the terms of the eclipse public license v 2 0",
    "cc0-title": "cc0 1 0 universal",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Licence, and the sentence identifiers that must occur in this order.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice", "apache-comply")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-grant", "mit-include")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl3-notice-later",)),
    ("GPL-3.0-or-later", ("gpl3-notice-any-later",)),
    ("GPL-3.0-or-later", ("gpl3-notice-option",)),
    ("GPL-3.0-or-later", ("gpl-redistribute-3",)),
    ("GPL-2.0-or-later", ("gpl-redistribute-2",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("MIT", ("mit-title",)),
    ("Apache-2.0", ("apache-title",)),
    ("LGPL-2.1-or-later", ("lgpl-redistribute-2",)),
    ("LGPL-3.0-or-later", ("lgpl-redistribute-3",)),
    ("AGPL-3.0-or-later", ("agpl-redistribute",)),
    ("EPL-2.0", ("epl-notice",)),
    ("EPL-2.0", ("epl-notice-v",)),
    ("CC0-1.0", ("cc0-title",)),
    ("Unlicense", ("unlicense",)),
)
#: Every licence also goes by its tag in a file header, ``SPDX-License-Identifier: <licence>``.
TAGS = {name: "spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", name.lower()) for name, _ in RULES}
SENTENCES |= {f"tag-{name}": tag for name, tag in TAGS.items()}
RULES += tuple((name, (f"tag-{name}",)) for name in TAGS)
#: A licence whose rule contains another's hides it.
HIDES = {"BSD-3-Clause": "BSD-2-Clause"}
#: Every known sentence has one of these stems, so other texts need no closer look.
STEMS = ("licen", "software", "redistribut", "cc0")
#: Any known sentence between two spaces; where one begins like another, the longer one.
KNOWN = f"(?<= )(?:{'|'.join(sorted(SENTENCES.values(), key=len, reverse=True))})(?= )"


def _known(lower: Column) -> Column:
    """Identifiers of the known sentences of a lower-case text, in order."""
    numbers = F.create_map(*(F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)))
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    return F.transform(F.regexp_extract_all(words, F.lit(KNOWN), F.lit(0)), lambda s: numbers[s])


def _in_order(rule: tuple[str, ...]) -> Column:
    """Whether the identifiers of a rule occur in this order, from one walk through ``sentences``."""
    if len(rule) == 1:
        return F.array_contains("sentences", rule[0])
    wanted = F.array(*map(F.lit, rule))
    met = F.aggregate("sentences", F.lit(0), lambda n, s: F.when(F.get(wanted, n) == s, n + 1).otherwise(n))
    return met == len(rule)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` and ``sentences`` (the identifiers found in the
    text, in order): one row per licence recognised in an input row.

    Null and empty texts give no row, repeated rows repeat their result, a null
    ``doc_id`` is carried along, other columns are ignored.
    """
    lower = F.lower("text")
    hinted = F.lit(False)
    for stem in STEMS:
        hinted = hinted | lower.contains(stem)
    found = docs.where(hinted).select("doc_id", _known(lower).alias("sentences")).where("size(sentences) > 0")
    rules = [F.when(_in_order(rule), F.lit(name)) for name, rule in RULES]
    named = F.array_distinct(F.array_compact(F.array(*rules)))
    for wide, narrow in HIDES.items():
        named = F.when(F.array_contains(named, wide), F.array_remove(named, narrow)).otherwise(named)
    return found.select("doc_id", F.explode(named).alias("license"), "sentences")

"""License notices in documents by patience alignment with templates.

Words that occur once in both text and template anchor the alignment. The
longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way, where more words are unique. Words that tell
licenses apart, such as Lesser or a version, have to be the same in both.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LEAST_COVERAGE = 0.8
MARKS = b".,;:!?\"'()[]*#$%&|<>"
#: Words that tell licenses of a family apart, and those after which a number does so.
TELLING = frozenset(
    w.encode()
    for w in """lesser library affero later endorse by by-sa by-nc by-nd by-nc-sa by-nc-nd sa nc nd attribution attribution-sharealike attribution-noncommercial attribution-noderivatives
    attribution-noderivs attribution-noncommercial-sharealike attribution-noncommercial-noderivatives attribution-noncommercial-noderivs sharealike noncommercial noderivatives noderivs""".split()
)
#: Names of licenses, which have to be the same too.
NAMES = frozenset((b"mit", b"apache", b"bsd", b"mozilla", b"mpl", b"isc"))
COMMON_TELLING = frozenset((b"by", b"library", b"later", b"attribution"))
BEFORE_VERSION = (TELLING - {b"later", b"endorse"}) | {b"version", b"v", b"license", b"licence", b"gpl", b"lgpl", b"agpl", b"mpl"}
#: Versions as written without punctuation, and how they are compared.
VERSIONS = {w.encode(): v.encode() for v in "1 2 3 4".split() for w in (v, v + "0", "v" + v, "v" + v + "0")} | {w: w[-2:] for w in (b"11", b"21", b"25", b"v11", b"v21", b"v25")}
#: A license text is looked for where enough runs of this many words occur that are unique in it.
RUN_WORDS = 4
LEAST_RUNS = 0.2


def _gnu_notices() -> dict[str, tuple[str, ...]]:
    notices = {}
    for short, name, versions in (("GPL", "General", "23"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", "3")):
        for version in versions:
            full = f"GNU {name} Public License"
            start = f"is free software: you can redistribute it and/or modify it under the terms of the {full} as published by the Free Software Foundation,"
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            dates = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.0": "June 1991", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}
            notices[f"{spdx}-only"] = (
                f"This work is licensed under the {full}, version {version}.",
                f"Licensed under the {full} version {version}",
                f"Licensed under the {short} version {version}",
                f"{start} version {version} of the License.",
                f"{full} Version {version}, {dates[spdx]}",
            )
            notices[f"{spdx}-or-later"] = (
                f"This work is licensed under the {full}, version {version} or later.",
                f"Licensed under the {full} version {version} or later",
                f"Licensed under the {short} version {version} or later",
                f"{start} either version {version} of the License, or (at your option) any later version.",
            )
    return notices


def _creative_commons_notices() -> dict[str, tuple[str, ...]]:
    notices = {}
    for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        notices[f"CC-{short}-4.0"] = (f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
    return notices


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = f"""{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
#: Notices by SPDX identifier, as their publishers word them. Names that start with LicenseRef are our own: a BSD license of which only the start is there, and a notice that grants nothing.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "MIT License Copyright",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."),
    **_gnu_notices(),
    **_creative_commons_notices(),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "BSD-2-Clause": (_BSD_2,),
    "BSD-3-Clause": (
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "LicenseRef-BSD": (_BSD, "Released under the BSD License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ),
    "LicenseRef-all-rights-reserved": ("All rights reserved.",),
}
SPDX_LINE = "SPDX-License-Identifier: {}"


def license_texts() -> dict[str, str]:
    """Whole license texts by SPDX identifier."""
    folder = files("loglens.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


def split_words(text: str) -> list[bytes]:
    """Words in lower case without punctuation."""
    return text.lower().encode().translate(None, MARKS).split()


def _even_versions(words: list[bytes]) -> list[bytes]:
    """The words with versions such as 2.0 and v2 written as 2."""
    return [VERSIONS.get(w, w) for w in words]


def _longest_ascent(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    ends: list[int] = []
    at: list[int] = []
    came = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(ends, value)
        ends[k : k + 1] = [value]
        at[k : k + 1] = [i]
        came[i] = at[k - 1] if k else -1
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(i)
        i = came[i]
    return found[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Aligned positions ``(in text, in template)`` in ascending order."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1 and there[w] == 1}
        unique = [(place[w], j) for j, w in enumerate(template[c:d], c) if w in place]
        anchors = [unique[i] for i in _longest_ascent([i for i, _ in unique])]
        pairs += anchors
        for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)], strict=True) if anchors else ():
            gaps.append((i + 1, k, j + 1, m))
    return sorted(pairs)


def telling_places(words: list[bytes], start: int, end: int) -> list[int]:
    """Places of words that tell licenses apart, among them numbers of versions."""
    return [i for i in range(start, end) if words[i] in TELLING or words[i] in NAMES or (i and words[i] in VERSIONS and words[i - 1] in BEFORE_VERSION)]


def _same_license(text: list[bytes], template: list[bytes], pairs: list[tuple[int, int]], first: int) -> bool:
    """Whether all telling words of the template are aligned and the text has no others in between.

    Additional words that are common in prose don't count, except for library
    before general.
    """
    there = {j for _, j in pairs}
    if any(j not in there for j in telling_places(template, 0, len(template))):
        return False
    here = {i for i, _ in pairs}
    # where the template's first words are missing, the word before may name another license
    start = first - 1 if first and pairs[0][1] else first
    extra = [i for i in telling_places(text, start, first + pairs[-1][0] + 1) if i - first not in here]
    return all(text[i] in COMMON_TELLING and text[i + 1 : i + 2] != [b"general"] for i in extra)


def find_notice(text: list[bytes], template: list[bytes], least: float = LEAST_COVERAGE) -> list[tuple[int, int, float]]:
    """Places of a template: first word, end, share of the template's words aligned.

    The text is aligned in windows that start at words of the template and
    are half as long again, so a notice that occurs often is found each time.
    A place that reads as another license of the family is passed over.
    """
    known, n = set(template), len(template)
    need = least * n
    hits = [i for i, w in enumerate(text) if w in known]
    found, clear, k = [], 0, 0
    for h, first in enumerate(hits):
        if first < clear:
            continue
        k = max(k, h)
        while k < len(hits) and hits[k] < first + n + n // 2:
            k += 1
        if k - h < need:
            continue
        pairs = align(text[first : first + n + n // 2], template)
        if pairs and pairs[0][0] == 0 and len(pairs) >= need:
            if not _same_license(text, template, pairs, first):
                continue
            clear = first + pairs[-1][0] + 1
            found.append((first, clear, len(pairs) / n))
    return found


def unique_runs(template: list[bytes]) -> dict[tuple[bytes, ...], int]:
    """Runs of words that occur once in the template, and where."""
    runs = [tuple(template[i : i + RUN_WORDS]) for i in range(len(template) - RUN_WORDS + 1)]
    counts = Counter(runs)
    return {run: i for i, run in enumerate(runs) if counts[run] == 1}


def find_text(text: list[bytes], template: list[bytes], least: float = LEAST_COVERAGE, runs: dict[tuple[bytes, ...], int] | None = None) -> list[tuple[int, int, float]]:
    """Places of a whole license text, with or without its title."""
    runs = unique_runs(template) if runs is None else runs
    hits = [(i, runs[run]) for i, run in enumerate(zip(*(text[k:] for k in range(RUN_WORDS)), strict=False)) if run in runs]
    found, n, clear, k = [], len(template), 0, 0
    for h, (i, place) in enumerate(hits):
        if i < clear:
            continue
        k = max(k, h)
        while k < len(hits) and hits[k][0] < i + n + n // 2:
            k += 1
        if k - h < LEAST_RUNS * len(runs):
            continue
        first = max(clear, i - place - n // 10)
        pairs = align(text[first : first + n + n // 2], template)
        if len(pairs) >= least * n:
            clear = first + pairs[-1][0] + 1
            found.append((first + pairs[0][0], clear, len(pairs) / n))
        else:
            clear = i + n // 10
    return found


def scan_licenses(documents: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """A row per notice found: ``doc_id, license, coverage, first_word, end_word``.

    Word positions count from 0, ends exclusive. Of templates that match at
    overlapping places, the one with most aligned words is kept; ties go to
    the first by name. Documents without a notice, empty and null texts have
    no row.
    """
    identified = {name: SPDX_LINE.format(name) for name in [*notices, *license_texts()] if not name.startswith("LicenseRef")}
    templates = [(name, _even_versions(split_words(t)), None) for name, texts in notices.items() for t in texts]
    templates += [(name, split_words(t), None) for name, t in identified.items()]
    whole = [(name, _even_versions(split_words(t))) for name, t in license_texts().items()]
    templates += [(name, t, unique_runs(t)) for name, t in whole]
    sought = [(name, t, runs, Counter(t), least * len(t)) for name, t, runs in templates]
    sought_words = frozenset(w for *_, counts, _ in sought for w in counts)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                words = split_words(text or "")
                present = set(words)
                if not present.isdisjoint(VERSIONS):
                    words = _even_versions(words)
                    present = set(words)
                present &= sought_words
                places = []
                for name, template, runs, counts, need in sought:
                    if sum(counts[w] for w in present & counts.keys()) >= need:
                        at = find_text(words, template, least, runs) if runs else find_notice(words, template, least)
                        places += [(-round(share * len(template)), name, a, b, share) for a, b, share in at]
                kept: list[tuple] = []
                for _, name, a, b, share in sorted(places):
                    if all(b <= k[3] or a >= k[4] for k in kept):
                        kept.append((doc_id, name, share, a, b))
                rows += sorted(kept, key=lambda r: r[3])
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "end_word"])

    schema = "doc_id long, license string, coverage double, first_word long, end_word long"
    return documents.select("doc_id", "text").mapInPandas(compute, schema)


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import chat, licenses, main_text, personal_data, quality, simhash, spot_signatures
from loglens.operators.components import component_roots


def components(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame([*edges, (1, None), (5, 5)], "a long, b long")).collect()}
    pairs = set(edges) | {(b, a) for a, b in edges}
    nodes = sorted({n for a, b in edges if a != b for n in (a, b)})
    assert found == components(nodes, lambda a, b: (a, b) in pairs)


def test_fingerprint_links_match_brute_force(spark, monkeypatch):
    """Also with every bucket treated as a large one."""
    rng = np.random.default_rng(2)
    prints = [int(p) for p in rng.integers(-(2**63), 2**63 - 1, 60)]
    for p in prints[:20]:
        for _ in range(6):
            p = int(np.int64(np.uint64(p % 2**64) ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False)))))
            prints.append(p)
    prints = sorted(set(prints))
    expected = components(prints, lambda a, b: bin((a ^ b) % 2**64).count("1") <= 2)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for most in (simhash.PAIRED_BUCKET, 1):
        monkeypatch.setattr(simhash, "PAIRED_BUCKET", most)
        roots = {r.node: r.root for r in component_roots(simhash.linked_fingerprints(table)).collect()}
        assert {p: roots.get(p, p) for p in prints} == expected


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == "0" * 16
    assert found[5].component_id == 4 and found[3].component_id == 3
    assert simhash.near_duplicates(no_documents).count() == 0
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 4} <= set(ids) and not {1, 2, 5} & set(ids)


def test_quality_statistics_match_a_plain_count(odd_documents, odd_texts, no_documents):
    for r in quality.judge(odd_documents, None).collect():
        text = odd_texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and r.kept != r.base_failed
    assert quality.judge(no_documents, None).count() == 0
    assert quality.keep_good_documents(odd_documents, None).columns == odd_documents.columns


def test_labeller_on_held_out_documents(spark, data_root):
    """Documents by odd id train; those by even id test."""
    tables = f"{data_root}/sf0.01"
    documents, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    labeller = quality.fit_labeller(documents, labels.where("doc_id % 2 = 1"))
    found = quality.judge(documents, labeller).join(labels.where("doc_id % 2 = 0"), "doc_id").where("not base_failed")
    share = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.97 and share[0] <= 0.2
    assert quality.fit_labeller(documents, labels.limit(0)) is None


def test_viterbi_equals_the_best_of_all_labelings():
    rng = np.random.default_rng(4)
    labeller = quality.LineLabeller(rng.normal(size=quality.N_FEATURES), rng.normal(size=(2, 2)))
    for n in (1, 2, 6):
        features = rng.normal(size=(n, quality.N_FEATURES))
        gains = features @ labeller.weights
        every = [[int(b) for b in f"{i:0{n}b}"] for i in range(2**n)]
        score = lambda x: sum(g for g, y in zip(gains, x, strict=True) if y) + sum(labeller.changes[a, b] for a, b in zip(x, x[1:], strict=False))
        assert labeller.label(features).tolist() == max(every, key=score)


def test_personal_data(spark, odd_documents, no_documents):
    """Numbers and addresses are made up or published test values."""
    text = "🙂 a@b.c_d@e.f 300.1.1.1 10.0.0.1 card 4111 1111 1111 1111 or 4111111111111112, +1 (555) 123-4567 x IBAN DE89 3704 0044 0532 0130 00. SSN 123-45-6789"
    found = personal_data.with_personal_data(spark.createDataFrame([(text,)], "text string")).first().spans
    values = [(personal_data.KINDS[s.kind].name, text[s.start : s.end]) for s in found]
    assert values == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
        ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789"),
    ]
    masked = personal_data.mask_personal_data(spark.createDataFrame([(text, 1), (None, 2)], "text string, n_chars long")).collect()
    assert masked[0].text.startswith("🙂 <email><email> 300.1.1.1 <ip> card <card> or") and masked[0].n_chars == len(masked[0].text)
    assert masked[1].text is None
    assert personal_data.mask_personal_data(odd_documents).columns == odd_documents.columns
    assert personal_data.with_personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data.mask_personal_data(no_documents).count() == 0


def test_long_runs_of_digits_and_letters(spark):
    texts = ["1 " * 60_000, "a" * 200_000, "+" + "1(" * 50_000, "1." * 50_000]
    assert personal_data.with_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).where("size(spans) > 0").count() <= 4


def test_spot_signatures(odd_documents, odd_texts, no_documents):
    rows = sorted(spot_signatures.compare_neighbours(odd_documents, 4).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted([*odd_texts, 4])
    order = sorted([*odd_texts, 4])
    for r, following in zip(rows, [*order[1:], order[0]], strict=True):
        text, other = odd_texts[r.doc_id], odd_texts[following]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + other[:quarter]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == spot_signatures.written(spot_signatures.signatures(text))
        assert r.near_next == spot_signatures.likeness(spot_signatures.signatures(text), spot_signatures.signatures(other))
    assert spot_signatures.compare_neighbours(no_documents).count() == 0
    assert spot_signatures.likeness(frozenset([1]), frozenset(range(9)), 0.5) == 0


def test_signatures_cover_texts_without_common_words():
    """Texts are made up of numbered words and of characters in a row."""
    for text in (" ".join(f"слово{i}" for i in range(200)), "".join(chr(0x4E00 + 7 * i) for i in range(200))):
        half = len(text) // 2
        signs, edited = spot_signatures.signatures(text), spot_signatures.signatures(text[:half] + "x " * 100)
        assert len(signs) >= 20 and 0.2 < spot_signatures.likeness(signs, edited) < 0.8


def test_documents_without_ids_have_neighbours(spark):
    for ids in ([None], [None, None, None], [None, 1, 2, 3], [None, None, 5, 6, 7, 8]):
        rows = [(d, f"{i} words of text number {i}") for i, d in enumerate(ids)]
        found = {(r.doc_id, r.edited_sha256) for r in spot_signatures.compare_neighbours(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()}
        edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for (_, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True)]
        assert found == {(d, hashlib.sha256(e.encode()).hexdigest()) for d, e in zip(ids, edited, strict=True)}


def test_license_scan(spark, odd_documents):
    """Texts are made up around the notices; one notice is reworded, one is cut short."""
    texts = [
        "Some words. Released under the MIT License. More text. Released under the MIT License.",
        "this work is LICENSED under the GNU General Public License (version 3)",
        "Licensed under nothing, the version of the work is 2.0 in general",
        None,
        "Copyright 2020 nobody. All rights reserved. All is well.",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.first_word, r.end_word) for r in sorted(found)] == [
        (0, "MIT", 2, 7), (0, "MIT", 9, 14), (1, "GPL-3.0-only", 0, 12), (4, "LicenseRef-all-rights-reserved", 3, 6),
    ]
    assert licenses.scan_licenses(odd_documents).count() == 0
    assert licenses.align("a x b c x d".split(), "a b x c d".split()) == [(0, 0), (2, 1), (3, 3), (5, 4)]


def test_licenses_are_named_right_or_not_at_all(spark, no_documents):
    """Made-up sentences, and license texts whose first or middle lines are missing."""
    whole = licenses.license_texts()
    gpl = whole["GPL-3.0-only"].splitlines()
    texts = {
        "Released under the Apache License": [],
        "Released under the BSD License": ["LicenseRef-BSD"],
        "Licensed under the Mozilla Public License, Version 2.0": ["MPL-2.0"],
        "The movie was released under the new license": [],
        "The MIT License (MIT)": ["MIT"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main()": ["GPL-2.0-or-later"],
        "some words before " + "\n".join(gpl[12:]): ["GPL-3.0-only"],
        "\n".join(gpl[:200] + gpl[240:]) + " and after": ["GPL-3.0-only"],
        "\n".join(whole["MPL-2.0"].splitlines()[5:]) * 2: ["MPL-2.0", "MPL-2.0"],
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.license for r in rows if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
    assert licenses.scan_licenses(no_documents).count() == 0


def test_licenses_of_a_family_are_told_apart(spark):
    """Texts are made up around the publishers' notices."""
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    whole = licenses.license_texts()
    bsd = licenses.NOTICES["BSD-3-Clause"][0]
    texts = {
        gnu.format("General", 3): ["GPL-3.0-or-later"],
        gnu.format("General", 2).replace(":", ";"): ["GPL-2.0-or-later"],
        gnu.format("Lesser General", 2.1): ["LGPL-2.1-or-later"],
        gnu.format("Affero General", 3): ["AGPL-3.0-or-later"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License v2.0": ["GPL-2.0-only"],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0-only"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY 3.0": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        bsd: ["BSD-3-Clause"],
        bsd[: bsd.index(" 3. ")]: ["BSD-2-Clause"],
        **{f"Some words first. {text} And some after.": [name] for name, text in whole.items()},
        whole["GPL-3.0-only"][:9000]: ["GPL-3.0-only"],
        whole["LGPL-2.0-only"][:9000]: ["LGPL-2.0-only"],
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.license for r in rows if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_page_text(spark):
    """Pages are made up for the test."""
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><div class=\"ad\">Buy now and save a lot</div>"
        "<article><h1>Title &amp; more</h1><p>First  <b>para</b>graph\n of text<br>goes on<p>a &lt; b<aside>see also</aside></article><section id=comments><p>nice words from a reader</section>"
        "<footer>&copy; someone else with many words</footer></body></html>"
    )
    weights = main_text.tag_weights([page])
    assert main_text.extract(page, weights) == "Title & more\nFirst paragraph of text goes on\na < b"
    rows = main_text.main_texts(spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", page)], "page_id long, url string, html string"), weights)
    assert [(r.text, r.n_chars) for r in sorted(rows.collect())][:2] == [("", 0), ("", 0)]


def test_page_text_of_wrapped_and_unclosed_parts():
    """Pages are made up for the test."""
    prose = "Words of the article that go on for a while."
    body = f"<nav>Home News</nav><h1>A title of five words</h1><p>{prose}</p><div class='sidebar'>More to read</div>"
    text = lambda page: main_text.extract(page, {})
    for name in ("content has-sidebar", "layout no-sidebar", "site comments-open", "notice"):
        assert text(f'<body><div class="{name}">{body}</div></body>') == f"A title of five words\n{prose}"
        assert text(f'<div class="{name}"><article>{prose}</article></div><footer>{"small print " * 20}</footer>') == prose
    assert text(f"<body><form action='/'>{body}</form></body>") == f"A title of five words\n{prose}"
    assert text(f"<p class=notice>We moved<p>{prose}<p>{prose}") == f"{prose}\n{prose}"
    assert text(f"<p class=notice>We moved<article><p>{prose}</article>") == prose
    assert text(f"<ul><li class=ad>Buy<li>{prose}</ul><p>{prose}") == f"{prose}\n{prose}"
    assert text(f"<article>{prose}</article><section id=comments><article class=comment>{'So true. ' * 50}</article></section>") == prose
    assert text(f"<article><h1>A title of five words</h1><div class=related>{prose}</div></article>") == f"A title of five words\n{prose}"


def test_perspectives(spark):
    """The turns are made up for the test."""
    turns = [(1, 0, "system", "Be kind"), (1, 2, "bo", "Hi Al"), (1, 1, "al", "Hello"), (1, 130, "al", None), (2, None, None, "x"), (3, 0, "system", "alone")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.conv_id, r.perspective, r.part): r for r in rows}
    assert set(views) == {(1, "al", 0), (1, "bo", 0), (1, "al", 1), (1, "bo", 1), (2, "unknown", 2**62)}
    bo = views[1, "bo", 0]
    assert bo.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=al\nHello<|im_end|>\n<|im_start|>assistant\nHi Al<|im_end|>\n"
    )
    assert [bo.text[s.start : s.end] for s in bo.learned] == ["Hi Al<|im_end|>"]
    assert len(views[1, "al", 1].learned) == 1 and not views[1, "bo", 1].learned

"""Input that is rare but valid: very long runs, missing ids, repeated rows, empty tables. All of it is made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from loglens.llm import byte_tokens, chat, main_text, personal_data

TURNS = "conv_id long, turn long, role string, text string, part int, _speakers string"
PAGES = "page_id long, url string, html string, text string"


def views(conversations: list[tuple]) -> set[tuple]:
    """Every dialogue as each speaker sees it, built turn by turn."""
    dialogues: dict = {}
    for conv, turn, role, text, *_ in conversations:
        dialogues.setdefault(conv, []).append((turn is None, turn or 0, role or "unknown", text or ""))
    found = set()
    for conv, turns in dialogues.items():
        for speaker in {role for *_, role, _ in turns} - {"system"}:
            text, learned = "", []
            for *_, role, said in sorted(turns):
                named = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}"
                text += f"<|im_start|>{named}\n"
                if role == speaker:
                    learned.append((len(text), len(text) + len(said) + len("<|im_end|>")))
                text += f"{said}<|im_end|>\n"
            found.add((conv, speaker, text, tuple(learned)))
    return found


def test_perspectives_match_a_plain_rendering(spark):
    pick = random.Random(2)
    turns = [(pick.choice([None, 1, 2, 3]), pick.choice([0, 1, 2]), pick.choice(["ann", "bob", "system", None]), pick.choice(["hi", None, "ü 🙂", ""]), 1, "own") for _ in range(60)]
    turns += turns[:5]
    got = [(r.conv_id, r.perspective, r.text, tuple(tuple(s) for s in r.learned)) for r in chat.rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()]
    assert len(got) == len(set(got)) and set(got) == views(turns)
    assert {conv for conv, *_ in got} == {None, 1, 2, 3}
    assert chat.rotate_perspectives(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("text", [" " * 30_000 + "x", "a" + "\n" * 20_000 + " b" + "\t" * 6_000, " \n" * 9_000 + "　", "y " + "　" * 7_000 + "z"])
def test_long_white_space_is_encoded_like_the_whole(text):
    tokenizer = byte_tokens.ByteTokenizer(byte_tokens.rank_file())
    assert tokenizer.encode(text) == tokenizer._library.encode_ordinary(text)


def test_white_space_beyond_the_pattern_search(spark, no_documents):
    tokenizer = byte_tokens.ByteTokenizer(byte_tokens.rank_file())
    text = "a" + " " * 1_000_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()
    assert byte_tokens.round_trip(no_documents, byte_tokens.rank_file()).count() == 0


LONG = "<p>" + "This is a long paragraph of plain words about the river and the old mill near the town. " * 4 + "</p>"


@pytest.mark.parametrize(
    ("body", "first", "last"),
    [
        (f"<article>{LONG}<table><tr><td>one</td><td>two</td></tr></table></article>", "This is", "one\ntwo"),
        (f"<article>{LONG}<ul><li>one</li><li>two</li></ul></article>", "This is", "one\ntwo"),
        (f"<article>{LONG}<figure><img><figcaption>Caption</figcaption></figure></article>", "This is", "Caption"),
        (f"<article>{LONG}<h2>End</h2></article>", "This is", "End"),
        (f"<article><p>Start</p>{'<table>' + '<tr><td>x</td><td>y</td></tr>' * 300 + '</table>'}{LONG}</article>", "Start", "near the town."),
        (f"<h1>Heading</h1><div>{LONG}{LONG}</div><div class='sidebar'>{LONG}</div>", "Heading", "near the town."),
    ],
)
def test_whole_articles(body, first, last):
    weights = main_text.tag_weights([f"<nav><ul><li><a>Home</a></li></ul></nav><article>{LONG * 5}</article>"] * 5)
    text = main_text.extract(f"<html><body><nav><a>Home</a></nav>{body}<footer>Imprint</footer></body></html>", weights)
    assert text.startswith(first) and text.endswith(last)
    assert "Home" not in text and "Imprint" not in text


@pytest.mark.parametrize("page", ["<a " * 50_000, "x > y " + "<a " * 50_000, "<p>hi</p><!-- " + "<b> " * 50_000, '<a "' * 50_000 + ">"])
def test_unclosed_tags_are_read_once(page):
    main_text.extract(page, {})


def test_pages_repeated_and_missing(spark):
    rows = [(1, "u", f"<article>{LONG}</article>", "own"), (1, "u", f"<article>{LONG}</article>", "own"), (None, None, None, None)]
    texts = sorted((r.page_id or 0, r.n_chars) for r in main_text.main_texts(spark.createDataFrame(rows, PAGES), {}).collect())
    assert texts == [(0, 0), (1, len(LONG) - 8), (1, len(LONG) - 8)]
    assert main_text.main_texts(spark.createDataFrame([], PAGES), {}).count() == 0


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """The four base kinds by plain patterns."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m[0]))


def test_personal_data_matches_plain_patterns(spark, monkeypatch):
    """Random texts from parts of addresses and numbers, with blocks so small that spans lie in several."""
    monkeypatch.setattr(personal_data, "BLOCK", 3)
    pick = random.Random(8)
    parts = ["a@b", ".c", "@", "10.", "1.2.3.4", "255", "256", "4111 1111 1111 1111", "+1", " ", "-", "(", ")", "5", "0", "x", "🙂", "_", "79927398713"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(400)]
    found = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for row in found:
        base = sorted((s.start, personal_data.KINDS[s.kind].name, s.end) for s in row.spans if s.kind < 4)
        assert base == base_spans(row.text)
        expected, at = "", 0
        for s in row.spans:
            if s.start >= at:
                expected += row.text[at : s.start] + f"<{personal_data.KINDS[s.kind].name}>"
            at = max(at, s.end)
        assert masked[row.doc_id] == expected + row.text[at:]


def test_many_addresses_in_one_text(spark):
    text = spark.createDataFrame([("10.2.3.4 " * 40_000,)], "text string")
    assert personal_data.mask_personal_data(text).first().text == "<ip> " * 40_000


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Addresses and numbers are made up for the test."""
    rows = [(1, "a@b.example c@d.example 10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 555-0100 or e@f.example"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.personal_data_spans(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {1: (2, 1, 0, 0), 2: (0, 0, 1, 0), 3: (1, 0, 0, 1), 4: (0, 0, 0, 0)}

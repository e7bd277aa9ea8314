"""Spans of personal data against the patterns' definition, and what the segment model adds."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np

from orderlens.llm import personal_data as pd

# Made-up addresses, numbers and keys.
LINES = [
    "write to ann.lee@mail.example.com, or a@b@c.org",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 10.0.0.255.",
    "card 4539 1488 0343 6467 not 4539 1488 0343 6468; 4111-1111-1111-1111x",
    "call +1 (377) 555-0271 or +49 30 1234567, not +12",
    'api_key = "9fceb02d0ae598e95dc970b74767f19372d61af8"',
    "@nothing.com .@x.y %@-.- 1234567890123456789012345",
    "",
]


def plain_spans(text: str) -> list[tuple[int, int, int, str]]:
    """The four kinds as their definition states them."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and pd._luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end(), pd.KINDS[k]) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m))


def written(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_pattern_spans_equal_their_definition_on_random_text():
    draw = random.Random(2)
    pieces = ["a.b", "@", "x.org", "1", "25", "4111", " ", "-", ".", "+", "(", ")", "\n", "é", "256", "10.0.0.1", "4539148803436467"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(1, 25)))
        base, _ = pd.find_spans(text, None)
        assert pd._written(base) == written(plain_spans(text)), text


def test_luhn_accepts_known_check_digits():
    assert pd._luhn("79927398713") and not pd._luhn("79927398710")


def test_the_model_finds_keys_and_disguised_addresses_and_keeps_the_patterns_spans(make_docs):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    texts = []
    for k in range(400):
        key = "".join(draw.choice("0123456789abcdef") for _ in range(40))
        value = [f"{word()}@{word()}.com", f'token = "{key}"', f"+1 (377) 555-{draw.randint(1000, 9999)}", f"{draw.randint(2, 99)} items", f"version {draw.randint(1, 9)}.0"][k % 5]
        texts.append(f"{word()} {word()} {value} {word()} {word()}")
    hidden = "reach me at annlee (at) mail.com or use 9fceb02d0ae598e95dc970b74767f19372d61af8 please, 12 items"
    docs = make_docs([*texts, hidden])
    rows = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    found = {(s.split(":")[0], hidden[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in rows[400].spans.split(",")}
    assert found == {("email", "annlee (at) mail.com"), ("secret", "9fceb02d0ae598e95dc970b74767f19372d61af8")}
    for k, text in enumerate(texts):
        assert rows[k].base_sha256 == hashlib.sha256(written(plain_spans(text)).encode()).hexdigest()
        assert set(filter(None, written(plain_spans(text)).split(","))) <= set(rows[k].spans.split(","))
    assert all(not rows[k].spans for k in range(3, 400, 5))


def test_odd_documents_have_no_personal_data(odd_docs, no_docs):
    rows = pd.find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.spans or r.n_email or r.n_card for r in rows)
    assert pd.find_personal_data(no_docs).count() == 0


def test_long_runs_are_searched_in_linear_time():
    for text in ("9" * 300_000, "a" * 300_000 + "@", "1 " * 100_000, "+" * 100_000):
        pd.find_spans(text, None)


def _random_model(draw: random.Random, lines: list[str]) -> pd.SegmentModel:
    model = pd.SegmentModel()
    facts = {f for line in lines for words in pd._stretches(line) for held in pd._candidates(line, words).values() for f in held}
    model.rows = {f: k for k, f in enumerate(sorted(facts))}
    model.weights = np.array([[draw.uniform(-1, 1) for _ in pd.LABELS] for _ in model.rows])
    model.follows = np.array([[draw.uniform(-1, 1) for _ in pd.LABELS] for _ in pd.LABELS])
    return model


def test_the_cut_equals_the_best_of_all_segmentations():
    draw = random.Random(4)
    lines = [" ".join(draw.choice(["12", "(at)", "+4", "a@b", "7-7", "x9"]) for _ in range(5)) for _ in range(25)]
    model = _random_model(draw, lines)

    def best(line, words, i, label):
        """The highest total score of words from ``i`` on, and its spans, over every segmentation and labelling."""
        if i == len(words):
            return 0.0, []
        ways = []
        for j in range(i + 1, min(i + pd.LONGEST, len(words)) + 1):
            scores = model.score(line, words, i, j)
            for k in range(len(pd.LABELS)):
                rest, spans = best(line, words, j, k)
                own = [pd.Span(*pd._trimmed(line, words[i][0], words[j - 1][1]), pd.LABELS[k])] if k else []
                ways.append((model.follows[label, k] + scores[k] + rest, own + spans))
        return max(ways, key=lambda way: way[0])

    for line in lines[:12]:
        for words in pd._stretches(line):
            words = words[:4]
            assert sorted(model.cut(line, words)) == sorted(best(line, words, 0, 0)[1])


def test_an_endless_line_of_numbers_needs_little_memory(monkeypatch):
    model = _random_model(random.Random(5), ["12 345 6789 0"])
    model.weights[:, 0] += 50  # finds nothing, so that only the search takes memory
    line, peaks = "12 345 6789 0 " * 500, []
    for stretch in (10_000, 100):
        monkeypatch.setattr(pd, "LONGEST_STRETCH", stretch)
        tracemalloc.start()
        assert pd.find_spans(line, model) == ([], [])
        peaks.append(tracemalloc.get_traced_memory()[1] / len(line))
        tracemalloc.stop()
    assert peaks[1] < 30 < peaks[0]

"""Removal of repeated text against a plain search for every string."""

from __future__ import annotations

import hashlib
import random

import pytest

from orderlens.llm import repeats


def plain_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Looks up every string of ``length`` bytes in a table of the smallest document that holds it."""
    first: dict[bytes, int] = {}
    order = [(repeats.NO_ID if i is None else i, i, (t or "").encode()) for i, t in rows]
    for doc, _, text in order:
        for k in range(len(text) - length + 1):
            first[text[k : k + length]] = min(doc, first.get(text[k : k + length], doc))
    out = []
    for doc, doc_id, text in order:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < doc:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def texts_with_shared_passages(seed: int, count: int, letters: str) -> list[tuple]:
    """Made-up texts: random letters with copied, edited and overlapping stretches of one another."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(0, 120)))
        for _ in range(rng.randrange(0, 4)):
            if texts:
                source = rng.choice(texts)
                start = rng.randrange(0, len(source) + 1)
                text += source[start : start + rng.randrange(0, 90)] + rng.choice(["", "#", "é"])
        texts.append(text)
    ids = rng.sample(range(1000), count)
    return list(zip(ids, texts))


@pytest.mark.parametrize("length, letters, group", [(50, "abcdefgh ", 200_000), (12, "ab", 200_000), (13, "abc", 3), (12, "a", 4)])
def test_result_equals_a_search_for_every_string(make_docs, monkeypatch, length, letters, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = texts_with_shared_passages(length, 150, letters)
    got = repeats.repeated_text(make_docs(rows), length).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_repeats(rows, length)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    got = repeats.repeated_text(odd_docs).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_repeats(rows, 50)
    assert repeats.repeated_text(no_docs).count() == 0


def test_texts_under_one_id_do_not_remove_each_other(make_docs):
    line, other = "the same line of more than fifty bytes stands here, twice", "another line of more than fifty bytes that is found once more"
    rows = [(5, line + other), (5, other + line), (5, line + other), (7, "x" + line), (None, other), (None, other)]
    got = repeats.repeated_text(make_docs(rows)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_repeats(rows, 50)


def test_a_long_text_is_hashed_in_stretches(make_docs, monkeypatch):
    rng = random.Random(3)
    long = "".join(rng.choice("abcdef ") for _ in range(5000))
    rows = [(1, long), (2, long[100:4000] + "!" + long[3000:]), (3, "ab" * 2000), (4, "ab" * 900)]
    monkeypatch.setattr(repeats, "STRETCH", 256)
    repeats._powers.cache_clear()
    import numpy as np

    from orderlens.llm.words import joined_texts

    data, offsets = joined_texts([t for _, t in rows])
    pieces = repeats.find_phrases(data, offsets)
    monkeypatch.undo()
    repeats._powers.cache_clear()
    whole = repeats.find_phrases(data, offsets)
    assert all(np.array_equal(a, b) for a, b in zip(pieces, whole))
    got = repeats.repeated_text(make_docs(rows)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_repeats(rows, 50)

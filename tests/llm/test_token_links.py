"""Token links against a plain comparison of all token pairs of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import token_links
from orderlens.llm.token_links import Sparse, TokenPair, row_products, row_sizes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder with tokenizers")


@pytest.fixture(scope="module")
def vocabularies():
    with open(os.path.join(FOLDER, token_links.BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(FOLDER, token_links.PIECE_TOKENIZER), "rb") as b:
        return a.read(), b.read()


def spans(ids: list[int], held: list[bytes]) -> list[tuple]:
    out, at = [], 0
    for k in ids:
        out.append((k, at, at + len(held[k])))
        at += len(held[k])
    return out


def plain_links(pair: TokenPair, texts: list[str | None]) -> list[tuple]:
    """Compares every token of A with every token of B, text by text."""
    documents, found = Counter(), []
    for text in texts:
        a = spans(pair.a.encode(" " + (text or ""), add_special_tokens=False).ids, pair.a_bytes)
        b = spans(pair.b.encode(text or ""), pair.b_bytes)
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(held[k] for k, *_ in side) != whole for side, held in ((a, pair.a_bytes), (b, pair.b_bytes))):
            found.append(None)
            continue
        links = [(x, y) for x, i, j in a for y, k, m in b if i < m and k < j]
        cuts = sorted({j for *_, j in a} & {j for *_, j in b})
        groups = [([x for x, _, j in side if low < j <= high]) for low, high in zip([0, *cuts], cuts) for side in (a, b)]
        documents.update(set(links))
        found.append((a, b, groups, links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for each in found:
        if each is None:
            out.append((0, 0, 0, 0, 0, 0, "", 0))
            continue
        a, b, groups, links = each
        sides = [",".join(map(str, g)) for g in groups]
        spelled = ";".join(f"{x}|{y}" for x, y in zip(sides[::2], sides[1::2]))
        shared = sum(len(x) * len(y) for x, y in zip(groups[::2], groups[1::2]))
        typical = sum(documents[k] == best[k[0]] for k in links)
        total = sum(documents[k] for k in links)
        out.append((len(a), len(b), len(sides) // 2, len(links), typical, total, hashlib.sha256(spelled.encode()).hexdigest(), shared))
    return out


TEXTS = [
    "The quick brown fox jumps over the lazy dog. The dog sleeps.",
    "Der schnelle braune Fuchs springt über den faulen Hund; naïve café, 日本語 and 🙂🙂 emoji",
    "numbers 1234567 and\ttabs\n\nlines   with   spaces  ",
    "a text with <|endoftext|> and <s> markers </s> as plain text",
    "…“quotes” – dashes ½ ﬁ ligature   no-break",
    "x",
    " leading space",
    "The quick brown fox jumps over the lazy dog. The dog sleeps.",
    None,
    "",
    "\x00\x01 control",
    "thstinnt thndhain onhalyti " * 40,
]


@pytest.mark.parametrize("block", [1 << 22, 40])
def test_links_equal_a_comparison_of_all_token_pairs(spark, make_docs, monkeypatch, vocabularies, block):
    docs = make_docs(TEXTS)
    want = [(k, *row) for k, row in enumerate(plain_links(TokenPair(*vocabularies), TEXTS))]
    monkeypatch.setattr(token_links, "BLOCK_CHARS", block)
    monkeypatch.setattr(token_links, "WORD_CHARS", block)
    monkeypatch.setattr(token_links, "PAIRS_SENT", 0 if block == 40 else 10**6)
    got = token_links.linked_tokens(docs.coalesce(1), *vocabularies)
    assert sorted(map(tuple, got.collect())) == want


def test_words_are_encoded_as_within_their_text(monkeypatch, vocabularies):
    pair = TokenPair(*vocabularies)
    texts = [t for t in TEXTS if t]
    by_word = token_links.linked(pair, texts)
    assert any(len(pair.words(t)) > 2 for t in texts)
    pair.cuts = False
    for a, b in zip(by_word, token_links.linked(pair, texts)):
        assert a[0].tolist() == b[0].tolist() and a[1] == b[1]
        assert a[2].tolist() == b[2].tolist() and a[3].tolist() == b[3].tolist()


def test_row_products_equal_dense_products():
    rng = np.random.default_rng(1)
    for _ in range(30):
        shape = rng.integers(1, 9, 3)
        dense = [rng.random(s) < 0.4 for s in (shape[:2], shape[1:])]
        a, b = (Sparse(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], m.shape[1]) for m in dense)
        product, values = row_products(a, b)
        got = np.zeros((shape[0], shape[2]), int)
        got[np.repeat(np.arange(shape[0]), np.diff(product.starts)), product.columns] = values
        want = dense[0].astype(int) @ dense[1].astype(int)
        assert np.array_equal(got, want) and np.array_equal(row_sizes(a, b), want.sum(axis=1))


def test_odd_rows(odd_docs, no_docs, vocabularies):
    got = token_links.linked_tokens(odd_docs, *vocabularies).collect()
    assert len(got) == odd_docs.count() and sum(r.n_a == 0 for r in got) == 2
    assert all((r.n_links > 0) == (r.groups_sha256 != "") for r in got)
    assert token_links.linked_tokens(no_docs, *vocabularies).count() == 0

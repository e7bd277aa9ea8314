"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes, so a text gives two sparse matrices: which
token covers which byte. Their product, tokens of A by tokens of B, holds the
number of bytes that two tokens share, and its entries are the overlap links.
Places where both tokenizers end a token cut the text into groups; the product of
the matrices of tokens and groups links all tokens that share a group.

The matrices are compressed sparse rows in plain arrays, multiplied row by row
(Gustavson): a row of the product merges the rows of B that the row of A names.
A first pass only adds up sizes; it is all that the shared-group links need, as a
long stretch without a common end would have very many of them.

Links of equal ids are then counted over all documents, which shows the usual
partners of each token and how typical a document's own links are.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sinks.scratch import saved
from orderlens.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts are taken in blocks of about so many characters, of which each different word is encoded once ...
BLOCK_CHARS = 1 << 23
#: ... with so many characters of words at a time.
WORD_CHARS = 1 << 19
#: Up to this many different id pairs, their counts are sent to every task; beyond, rows are shuffled to them.
PAIRS_SENT = 4_000_000
SPACE = "▁"
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Sparse(NamedTuple):
    """A matrix of ones and counts: row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def row_sizes(a: Sparse, b: Sparse) -> np.ndarray:
    """How many entries of ``b`` each row of the product ``a b`` merges; its number of entries if no two fall together."""
    sums = np.concatenate(([0], np.cumsum(np.diff(b.starts)[a.columns])))
    return np.diff(sums[a.starts])


def row_products(a: Sparse, b: Sparse) -> tuple[Sparse, np.ndarray]:
    """The product ``a b`` and the value of each entry: how many columns of ``a`` led to it."""
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[a.columns] - ends + sizes, sizes)
    rows = np.repeat(np.arange(len(a.starts) - 1), row_sizes(a, b))
    entries = rows * b.width + b.columns[taken]
    if (entries[1:] < entries[:-1]).any():
        entries = np.sort(entries)
    first = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]]) if len(entries) else np.empty(0, np.int64)
    merged = entries[first]
    starts = np.searchsorted(merged, np.arange(len(a.starts)) * b.width)
    return Sparse(starts, merged % b.width, b.width), np.diff(np.append(first, len(entries)))


def _characters_of_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follows from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.a = tokenizers.Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        plain = _characters_of_bytes()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            self.a_bytes[k] = bytes(plain[c] for c in token) if all(c in plain for c in token) else token.encode()
        pieces = [self.b.id_to_piece(k) for k in range(len(self.b))]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)
        ]
        self.lengths = [np.array([len(x) for x in held]) for held in (self.a_bytes, self.b_bytes)]
        # Without a token that goes on behind a space, a text may be cut before any single space.
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        # Each id as text with each separator that can follow it: within a side, between sides, between groups.
        self.written = [f"{k}{mark}".encode() for held in (self.a_bytes, self.b_bytes) for mark in ",|;" for k in range(len(held))]

    def words(self, text: str) -> list[str]:
        """The text cut at single spaces: both tokenizers encode each part, with its space, as they do within the text."""
        return _SINGLE_SPACE.split(text) if self.cuts else [text]


class Aligned(NamedTuple):
    """Per text: the columns of ``COUNTS``, its groups as text and its links as id pairs ``codes[starts[i]:starts[i + 1]]``."""

    counts: np.ndarray
    groups: list[bytes]
    starts: np.ndarray
    codes: np.ndarray


def _spelling(held: list[bytes], ids: list[list[int]]) -> bytes:
    return b"".join(map(held.__getitem__, chain.from_iterable(ids)))


def _drop_misspelled(pair: TokenPair, texts: list[bytes], a_lists: list[list[int]], b_lists: list[list[int]]) -> None:
    """Empties the tokens of each text that one of the tokenizers does not spell exactly; searches by halves."""
    whole = b"".join(texts)
    if all(_spelling(held, ids) == whole for held, ids in ((pair.a_bytes, a_lists), (pair.b_bytes, b_lists))):
        return
    if len(texts) == 1:
        a_lists[0] = b_lists[0] = []
        return
    half = len(texts) // 2
    for part in (slice(None, half), slice(half, None)):
        a_part, b_part = a_lists[part], b_lists[part]
        _drop_misspelled(pair, texts[part], a_part, b_part)
        a_lists[part], b_lists[part] = a_part, b_part


def align(pair: TokenPair, texts: list[str]) -> Aligned:
    """Both tokenizations of each text, side by side; no tokens for a text that one of them spells differently."""
    a_lists = [e.ids for e in pair.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
    b_lists = pair.b.encode(texts, num_threads=1)
    _drop_misspelled(pair, [b" " + t.encode() for t in texts], a_lists, b_lists)
    sides = [np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists)]
    edges = [np.concatenate(([0], np.cumsum([len(x) for x in lists]))) for lists in (a_lists, b_lists)]
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(pair.lengths, sides)]
    size = int(ends[0][-1]) if len(ends[0]) else 0

    a_by_byte = Sparse(np.concatenate(([0], ends[0])), np.arange(size), size)
    byte_by_b = Sparse(np.arange(size + 1), np.repeat(np.arange(len(sides[1])), pair.lengths[1][sides[1]]), len(sides[1]))
    links, _ = row_products(a_by_byte, byte_by_b)

    common = np.intersect1d(ends[0], ends[1], assume_unique=True)
    of_group = [np.searchsorted(common, e) for e in ends]
    group_edges = [np.searchsorted(g, np.arange(len(common) + 1)) for g in of_group]
    a_by_group = Sparse(np.arange(len(sides[0]) + 1), of_group[0], len(common))
    group_by_b = Sparse(group_edges[1], np.arange(len(sides[1])), len(sides[1]))
    shared = row_sizes(a_by_group, group_by_b)

    # Both sides in one row: the A tokens of a group, then its B tokens.
    written = np.empty(len(sides[0]) + len(sides[1]), np.int64)
    for k, (ids, groups) in enumerate(zip(sides, of_group)):
        last = np.append(groups[1:] != groups[:-1], True)[: len(groups)]
        marks = np.where(last, k + 1, 0)
        offset = k * 3 * len(pair.a_bytes)
        written[np.arange(len(ids)) + group_edges[1 - k][groups + k]] = offset + marks * len(pair.lengths[k]) + ids
    text_edges = edges[0] + edges[1]
    spelled = [b"".join(map(pair.written.__getitem__, written[i:j].tolist())) for i, j in zip(text_edges[:-1], text_edges[1:])]

    rows = np.repeat(np.arange(len(sides[0])), np.diff(links.starts))
    codes = sides[0][rows] * len(pair.b_bytes) + sides[1][links.columns]
    link_edges = links.starts[edges[0]]
    group_counts = np.diff(np.append(of_group[0], len(common))[edges[0]])
    shared_sums = np.diff(np.concatenate(([0], np.cumsum(shared)))[edges[0]])
    counts = np.stack([np.diff(edges[0]), np.diff(edges[1]), group_counts, np.diff(link_edges), shared_sums])
    return Aligned(counts, spelled, link_edges, codes)


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]


def _align_words(pair: TokenPair, words: list[str]) -> Aligned:
    found, first = [], 0
    sizes = np.cumsum([len(w) for w in words])
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + WORD_CHARS, side="right")))
        found.append(align(pair, words[first:last]))
        first = last
    ends = np.cumsum(np.concatenate([np.diff(x.starts) for x in found]))
    joined = [np.concatenate(x, axis=-1) for x in ([f.counts for f in found], [f.codes for f in found])]
    return Aligned(joined[0], [g for f in found for g in f.groups], np.concatenate(([0], ends)), joined[1])


def linked(pair: TokenPair, texts: list[str]) -> list[tuple]:
    """Per text, none empty: its counts, the hash of its groups, its distinct id pairs and how often it holds each."""
    numbers: dict[str, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in pair.words(t)] for t in texts]
    found = _align_words(pair, list(numbers))
    edges = np.concatenate(([0], np.cumsum([len(w) for w in words])))
    rows = np.fromiter(chain.from_iterable(words), np.int64, edges[-1])
    # A word without tokens leaves its whole text without them.
    spelled = np.minimum.reduceat(found.counts[0][rows], edges[:-1]) > 0
    counts = np.add.reduceat(found.counts[:, rows], edges[:-1], axis=1) * spelled

    sizes = np.diff(found.starts)[rows]
    owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(edges)), sizes)
    ends = np.cumsum(sizes)
    codes = found.codes[np.arange(ends[-1]) + np.repeat(found.starts[rows] - ends + sizes, sizes)]
    bits = (len(pair.a_bytes) * len(pair.b_bytes)).bit_length()
    held, times = np.unique(owner << bits | codes, return_counts=True)
    starts = np.searchsorted(held >> bits, np.arange(len(texts) + 1))
    held &= (1 << bits) - 1
    out = []
    for k, (i, j) in enumerate(zip(starts[:-1], starts[1:])):
        if spelled[k]:
            groups = b"".join(map(found.groups.__getitem__, words[k]))[:-1]
            out.append((counts[:, k], hashlib.sha256(groups).hexdigest(), held[i:j], times[i:j]))
        else:
            out.append((counts[:, k], "", held[:0], times[:0]))
    return out


def _read_links(byte_vocabulary: str, piece_model: bytes, code_type: pa.DataType):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(byte_vocabulary, piece_model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = np.cumsum([len(t) for t in texts])
            first = 0
            while first < len(texts):
                origin = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, origin + BLOCK_CHARS, side="right")))
                filled = [k for k in range(first, last) if texts[k]]
                nothing = (np.zeros(len(COUNTS), np.int64), "", np.empty(0, np.int64), np.empty(0, np.int64))
                rows = dict(zip(filled, linked(pair, [texts[k] for k in filled]) if filled else []))
                counts, hashes, codes, times = zip(*[rows.get(k, nothing) for k in range(first, last)])
                columns = [pa.array(c) for c in np.stack(counts, axis=1)]
                lists = [pa.array(codes, pa.list_(code_type)), pa.array(times, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *columns, pa.array(hashes), *lists],
                    names=["doc_id", *COUNTS, "groups_sha256", "pairs", "times"],
                )
                first = last

    return read


def token_links(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> tuple[DataFrame, DataFrame]:
    """The links of every row of ``docs``, and of all documents together.

    ``byte_vocabulary`` is the JSON of a byte-level tokenizer (A), ``piece_model`` a SentencePiece model (B).
    First table: ``row`` (a number of its own), ``doc_id``, the columns of ``COUNTS``, ``groups_sha256`` and the
    distinct id ``pairs`` with their ``times``. Second table: ``pair`` (A id times B's vocabulary size plus B id),
    ``documents`` that hold it linked, and whether that is the ``best`` of its A id. A text that is null, empty or
    not spelled exactly by both tokenizers has no tokens. Repeated rows count each.
    """
    b_size = len(sentencepiece.SentencePieceProcessor(model_proto=piece_model))
    narrow = (max(json.loads(byte_vocabulary)["model"]["vocab"].values()) + 2) * b_size < 2**31
    code_type, code = (pa.int32(), "int") if narrow else (pa.int64(), "long")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"doc_id long, {counts}, groups_sha256 string, pairs array<{code}>, times array<int>"
    read = docs.select("doc_id", "text").mapInArrow(_read_links(byte_vocabulary, piece_model, code_type), schema)
    links = saved(read.withColumn("row", F.monotonically_increasing_id()), "token-links")
    held = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    held = saved(held, "token-pairs").withColumn("a", F.floor(F.col("pair") / b_size))
    highest = held.groupBy("a").agg(F.max("documents").alias("highest"))
    pairs = held.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    return links, saved(pairs, "token-pairs")


def linked_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Per row of ``docs`` its tokens, groups and links, and how common its links are in all documents.

    ``n_best`` counts links that are the most common ones of their A id (ties included), ``count_sum`` adds up
    the number of documents behind each link, ``n_shared`` counts pairs of tokens in the same group.
    """
    links, pairs = token_links(docs, byte_vocabulary, piece_model)
    known = F.broadcast(pairs) if pairs.count() <= PAIRS_SENT else pairs
    each = links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    each = each.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times"))
    sums = each.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    rated = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return links.join(sums, "row", "left").select("doc_id", *COUNTS[:4], *rated, "groups_sha256", COUNTS[4])


def document_token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token links of every stored document, for the two vocabularies in ``tokenizer_dir`` (or ``TOKENIZER_DIR``)."""
    held = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(held, BYTE_TOKENIZER), encoding="utf-8") as vocabulary, open(os.path.join(held, PIECE_TOKENIZER), "rb") as model:
        return linked_tokens(read_table(spark, folder, "documents"), vocabulary.read(), model.read())

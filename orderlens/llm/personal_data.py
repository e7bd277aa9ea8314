"""Personal data and secrets in whole texts.

Four kinds with a fixed notation (e-mail, IP address, card and phone number) are
found by pattern. A semi-Markov conditional random field then looks for what the
patterns miss: disguised addresses, numbers written another way, access keys. It
scores whole candidate segments of up to ``LONGEST`` words by what they hold and
what stands before them, and dynamic programming over all ways to cut a stretch
of words into segments chooses boundaries and kinds together. It learns from the
patterns' own finds in a sample of the texts, some of them rewritten in the
disguises people use.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
#: Segment labels: no personal data, then the kinds.
LABELS = ("", *KINDS)
#: Most words in a segment; documents in the training sample; stretches of words learned from.
LONGEST, SAMPLE_DOCUMENTS, TRAINING_STRETCHES = 6, 4000, 900
#: Stretches that must share a fact for it to count: the patterns label what they miss as harmless, and facts of
#: a single stretch would learn that by heart.
SEEN_IN = 3

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# A match that fails at the first digit of a run fails at all others, so runs are tried once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")  # possessive: a long run leaves no states to go back to
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b[\s\"']*[=:]\s*[\"']?([A-Za-z0-9/+_-]{16,})")
#: Only words with a digit or an "at" sign can be part of a segment's core.
MARK = re.compile(r"[0-9@]|[(\[]at[)\]]")
MARKED_WORD = re.compile(r"(?<!\S)(?:(?![(\[]at[)\]])[^\s0-9@])*+(?:[0-9@]|[(\[]at[)\]])\S*+")
WORD = re.compile(r"\S+")
LONE_AT = re.compile(r"@|[(\[]at[)\]]")
WORD_BEFORE = re.compile(r"(\S+)\s+$")
#: Characters looked at for the word before a lone "at" sign.
LONGEST_WORD = 80
#: Words cut into segments at once.
LONGEST_STRETCH = 5000
EDGES = "\"'`.,;:!?()[]<>{}#$%&*|"


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and _luhn(digits)


def _is_byte(digits: str) -> bool:
    return len(digits.lstrip("0")) < 4 and int(digits) < 256


def _emails(line: str) -> Iterator[tuple[int, int]]:
    done, at = 0, line.find("@")
    while at >= 0:
        start = at
        while start > done and line[start - 1] in LOCAL_PART:
            start -= 1
        # What was looked at once belongs to this sign alone, since no local part holds one.
        done, found = at + 1, DOMAIN.match(line, at + 1)
        if start < at and found:
            done = found.end()
            yield start, done
        at = line.find("@", done)


def pattern_spans(line: str) -> list[Span]:
    """The e-mail addresses, IP addresses, card and phone numbers of a line, by kind and place."""
    found = [Span(i, j, "email") for i, j in _emails(line)]
    found += [Span(*m.span(), "ip") for m in IP.finditer(line) if all(map(_is_byte, m.group().split(".")))]
    found += [Span(*m.span(), "card") for m in CARD.finditer(line) if _is_card(_digits(m.group()))]
    found += [Span(*m.span(), "phone") for m in PHONE.finditer(line) if 9 <= len(_digits(m.group())) <= 15]
    return found


def marked_lines(text: str) -> Iterator[tuple[int, str]]:
    """Start and content of each line that can hold a find; no pattern crosses a line."""
    at = 0
    while found := MARK.search(text, at):
        start = text.rfind("\n", at, found.start()) + 1 or at
        end = text.find("\n", found.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]
        at = end


def _stretches(line: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of marked words to be cut into segments; a lone "at" sign brings the word on either side along.

    A run ends after ``LONGEST_STRETCH`` words, so that an endless line of numbers takes no more memory than a long one.
    """
    run: list[tuple[int, int]] = []
    for found in MARKED_WORD.finditer(line):
        start, end = found.span()
        words = [(start, end)]
        if LONE_AT.fullmatch(line, start, end):
            before = WORD_BEFORE.search(line, max(run[-1][1] if run else 0, start - LONGEST_WORD), start)
            after = WORD.search(line, end)
            words = [*([before.span(1)] if before else []), *words, *([after.span()] if after else [])]
        if run and WORD.search(line, run[-1][1], words[0][0]):
            yield run
            run = []
        if len(run) >= LONGEST_STRETCH:
            yield run
            run = []
        run += [w for w in words if not run or w[0] >= run[-1][1]]
    if run:
        yield run


def _trimmed(line: str, start: int, end: int) -> tuple[int, int]:
    part = line[start:end]
    opened = part.lstrip(EDGES.replace("(", "") if "(" in part[:1] and ")" in part else EDGES)
    return end - len(opened), start + len(part.rstrip(EDGES))


def _size(n: int) -> int:
    return bisect_left((0, 1, 2, 3, 4, 6, 8, 9, 11, 12, 15, 16, 19, 24, 39), n)


def _facts(line: str, start: int, end: int, words: int) -> list[str]:
    """What a segment holds as a whole, and the word before it."""
    start, end = _trimmed(line, start, end)
    part = line[start:end]
    digits = _digits(part)
    letters = sum(map(str.isalpha, part))
    kept = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "0", part[:80]))
    before = WORD.findall(line[max(0, start - 24) : start])
    facts = ["any", f"words {words}", f"digits {_size(len(digits))}", f"letters {_size(letters)}"]
    facts += [f"marks {_size(len(part) - len(digits) - letters)}", f"dots {min(part.count('.'), 5)}"]
    facts += [f"shape {kept[:12]}", f"before {before[-1].lower()[-12:] if before else ''}"]
    flags = {
        "at": "@" in part or "(at)" in part or "[at]" in part,
        "plus": part.startswith("+"),
        "bracket": "(" in part,
        "hex": re.fullmatch(r"[0-9a-fA-F]{16,}", part),
        "card": _is_card(digits),
        f"mixed {_size(len(part))}": words == 1 and digits and letters > 3,
    }
    return facts + [name for name, holds in flags.items() if holds]


def _candidates(line: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], list[str]]:
    """The facts of every candidate segment, from word ``i`` to before word ``j``."""
    ends = [(i, j) for i in range(len(words)) for j in range(i + 1, min(i + LONGEST, len(words)) + 1)]
    return {(i, j): _facts(line, words[i][0], words[j - 1][1], j - i) for i, j in ends}


class SegmentModel:
    """Weights of facts for each label, and of a label following another."""

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.weights = np.zeros((0, len(LABELS)))
        self.follows = np.zeros((len(LABELS), len(LABELS)))

    def segments(self, line: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], list[int]]:
        """Rows of the known facts of every candidate segment."""
        found = _candidates(line, words)
        return {place: [self.rows[f] for f in facts if f in self.rows] for place, facts in found.items()}

    def scores(self, segments: dict[tuple[int, int], list[int]]) -> dict[tuple[int, int], np.ndarray]:
        out = {}
        for (i, j), rows in segments.items():
            score = self.weights[rows].sum(axis=0)
            if j > i + 1:
                score[0] = -np.inf  # words outside a find stand alone
            out[i, j] = score
        return out

    def score(self, line: str, words: list[tuple[int, int]], i: int, j: int) -> np.ndarray:
        """The score of each label for the segment from word ``i`` to before word ``j``."""
        facts = _facts(line, words[i][0], words[j - 1][1], j - i)
        score = self.weights[[self.rows[f] for f in facts if f in self.rows]].sum(axis=0)
        if j > i + 1:
            score[0] = -np.inf  # words outside a find stand alone
        return score

    def cut(self, line: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation of a stretch, as the spans of its finds.

        Segments are scored as the search reaches them; only the best way to each word is kept.
        """
        size = (len(words) + 1, len(LABELS))
        best, begun, earlier_label = np.full(size, -np.inf), np.zeros(size, np.int32), np.zeros(size, np.int8)
        best[0, 0] = 0.0
        for j in range(1, len(words) + 1):
            for i in range(max(0, j - LONGEST), j):
                ways = best[i][:, None] + self.follows + self.score(line, words, i, j)
                found = ways.max(axis=0)
                better = found > best[j]
                best[j][better], begun[j][better] = found[better], i
                earlier_label[j][better] = ways.argmax(axis=0)[better]
        spans, j, label = [], len(words), int(best[-1].argmax())
        while j:
            i, earlier = int(begun[j, label]), earlier_label[j, label]
            if label:
                spans.append(Span(*_trimmed(line, words[i][0], words[j - 1][1]), LABELS[label]))
            j, label = i, int(earlier)
        return spans

    def gradients(self, segments: dict, truth: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected counts over all segmentations of one stretch."""
        scores, n = self.scores(segments), max(j for _, j in segments)
        ahead, back = (np.full((n + 1, len(LABELS)), -np.inf) for _ in range(2))
        ahead[0, 0], back[n] = 0.0, 0.0
        total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        entering = np.full_like(ahead, -np.inf)
        for j in range(n + 1):
            if j:
                ahead[j] = total(np.stack([entering[i] + scores[i, j] for i in range(max(0, j - LONGEST), j)]), 0)
            entering[j] = total(ahead[j][:, None] + self.follows, 0)
        leaving = np.full_like(back, -np.inf)
        for i in range(n - 1, -1, -1):
            leaving[i] = total(np.stack([scores[i, j] + back[j] for j in range(i + 1, min(i + LONGEST, n) + 1)]), 0)
            back[i] = total(self.follows + leaving[i], 1)
        norm = total(ahead[n], 0)
        facts, follows = np.zeros_like(self.weights), np.zeros_like(self.follows)
        for (i, j), rows in segments.items():
            np.add.at(facts, rows, -np.exp(entering[i] + scores[i, j] + back[j] - norm))
        for i in range(n):
            follows -= np.exp(ahead[i][:, None] + self.follows + leaving[i] - norm)
        before = 0
        for i, j, label in truth:
            np.add.at(facts, (segments[i, j], label), 1)
            follows[before, label] += 1
            before = label
        return facts, follows


def _disguised(line: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """The line with some finds written as people write them to escape patterns."""
    out, moved, at = "", [], 0
    for span in spans:
        part, way = line[span.start : span.end], draw.random()
        if span.kind == "email" and way < 0.5:
            part = part.replace("@", draw.choice([" (at) ", "(at)", " [at] ", " @ "]))
        elif span.kind == "phone" and way < 0.5:
            part = re.sub(r"^\+[0-9]+[ .-]*", draw.choice(["", "00", "("]) if "(" not in part else "", part)
        out += line[at : span.start]
        moved.append(Span(len(out), len(out) + len(part), span.kind))
        out += part
        at = span.end
    return out + line[at:], moved


def fit_segment_model(texts: list[str], epochs: int = 6, rate: float = 0.3) -> SegmentModel | None:
    """Learns from the patterns' finds in ``texts``; None where they find nothing."""
    draw, model, examples = random.Random(1), SegmentModel(), []
    for text in texts:
        for _, line in marked_lines(text):
            spans: list[Span] = []
            for span in sorted([*pattern_spans(line), *(Span(*m.span(1), "secret") for m in KEY.finditer(line))]):
                if not spans or span.start >= spans[-1].end:
                    spans.append(span)
            line, spans = _disguised(line, spans, draw)
            for words in _stretches(line):
                truth, i = [], 0
                while i < len(words):
                    held = [s for s in spans if s.start < words[i][1] and s.end > words[i][0]]
                    j = i + 1
                    while held and j < len(words) and words[j][0] < held[0].end:
                        j += 1
                    truth.append((i, j, LABELS.index(held[0].kind) if held else 0))
                    i = j
                if len(words) <= 30 and all(j - i <= LONGEST for i, j, _ in truth):
                    examples.append((line, words, truth))
    draw.shuffle(examples)
    if not any(label for _, _, truth in examples for _, _, label in truth):
        return None
    chosen = examples[:TRAINING_STRETCHES]
    seen = Counter(f for line, words, _ in chosen for f in {f for facts in _candidates(line, words).values() for f in facts})
    model.rows = {fact: k for k, fact in enumerate(sorted(f for f, n in seen.items() if n >= SEEN_IN))}
    prepared = [(model.segments(line, words), truth) for line, words, truth in chosen]
    model.weights = np.zeros((len(model.rows), len(LABELS)))
    values = (model.weights, model.follows)
    squares, sums = ([np.full_like(x, start) for x in values] for start in (1e-2, 0.0))
    for _ in range(epochs):
        draw.shuffle(prepared)
        for segments, truth in prepared:
            for value, gradient, square, total in zip(values, model.gradients(segments, truth), squares, sums):
                square += gradient**2
                value += rate * gradient / np.sqrt(square)
                total += value
    # The mean over all steps: the last stretches seen must not outweigh the others.
    model.weights, model.follows = (total / (epochs * len(prepared)) for total in sums)
    return model


def find_spans(text: str, model: SegmentModel | None) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that the model adds beside them, in code points of ``text``."""
    base, added = [], []
    for start, line in marked_lines(text):
        known = pattern_spans(line)
        base += [Span(start + s.start, start + s.end, s.kind) for s in known]
        # The furthest end of all spans up to each start tells whether any of them reaches into a find.
        known = sorted(known)
        starts, reached = [k.start for k in known], list(accumulate((k.end for k in known), max))
        for words in _stretches(line) if model else ():
            for s in model.cut(line, words):
                before = bisect_left(starts, s.end)
                if s.start < s.end and not (before and reached[before - 1] > s.start):
                    added.append(Span(start + s.start, start + s.end, s.kind))
    return base, added


def _written(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in ordered)


def _finder(model: SegmentModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, written = [], [], []
            for text in batch.column("text"):
                base, added = find_spans(text.as_py() or "", model)
                counts.append([sum(s.kind == kind for s in base) for kind in KINDS[:4]])
                digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
                written.append(_written(base + added))
            numbers = [pa.array(n) for n in np.array(counts, np.int64).reshape(-1, 4).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(digests, pa.string()), pa.array(written, pa.string())],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
            )

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists kind:start:end in code points, ends exclusive; ``base_sha256`` is a digest of the
    patterns' spans alone. A null or empty text has none. Repeated rows are each searched; other columns
    are not read. The model is fitted on about ``SAMPLE_DOCUMENTS`` documents chosen by the hash of their id.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
    texts = sample.where(F.col("text").rlike("[0-9@]")).orderBy("doc_id", "text").toPandas()["text"]
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return rows.mapInArrow(_finder(fit_segment_model(list(texts))), schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document."""
    return find_personal_data(read_table(spark, folder, "documents"))

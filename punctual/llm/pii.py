"""Find personal data in texts: patterns with checks, and a trained character tagger.

E-mail addresses, IP addresses, card and phone numbers in their usual form are
found by patterns and checks. A character-level LSTM with CRF transitions learns
from those spans, also as they look without a country code, and adds spans that
the patterns miss. It reads overlapping windows wherever a digit or an ``@``
stands, as every such span holds one; each character takes its tag from the window
that shows most around it, and spans are read off the whole text. An added span
must pass the check of its kind and must not touch a pattern's span.

Places are code points. A null or empty text has no spans. Null ids and repeated
rows come back as they are. Where no pattern is found anywhere, nothing is learned
or added.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.tagger import Tagger, classify
from punctual.llm.tokens import pieces

KINDS = ("email", "ip", "card", "phone")

NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

#: Documents to learn from, and characters of each at most.
SAMPLE_DOCS = 600
SAMPLE_CHARS = 20_000
STEPS = 200
BATCH = 64
#: Windows are twice as long as their distance; the middle half of each decides.
STRIDE = 32


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind: str, text: str) -> bool:
    """The check of a kind of span."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "email":
        return text.count("@") == 1 and text.index("@") > 0 and HOST.fullmatch(text[text.index("@") :]) is not None
    if kind == "ip":
        return NUMBERS["ip"].fullmatch(text) is not None and all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the usual forms, by kind, from left to right without overlap in a kind."""
    spans, free = [], 0
    for m in HOST.finditer(text) if "@" in text else ():
        free = max(free, text.rfind("@", free, m.start()) + 1)
        name = text[free : m.start()]
        length = len(name) - len(name.rstrip(NAME))
        if length:
            spans.append(("email", m.start() - length, m.end()))
            free = m.end()
    for kind, pattern in NUMBERS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if passes(kind, m[0])]
    return spans


def windows(text: str) -> np.ndarray:
    """Numbers of the windows whose middle holds a digit or ``@``, and of their neighbours."""
    cells = {m.start() // STRIDE for m in re.finditer("[0-9@]", text)}
    return np.array(sorted({c + d for c in cells for d in (-1, 0, 1) if 0 <= (c + d) * STRIDE < len(text)}), dtype=np.int64)


def cut(classes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The windows as rows, padded where they pass an end of the text."""
    padded = np.concatenate([np.zeros(STRIDE // 2, dtype=classes.dtype), classes, np.zeros(2 * STRIDE, dtype=classes.dtype)])
    return padded[numbers[:, None] * STRIDE + np.arange(2 * STRIDE)]


def without_country_codes(text: str, spans: list[tuple[str, int, int]]) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with phone numbers as they are written inside a country, and the places of all spans in it."""
    codes = sorted((a, a + len(re.match(r"\+[0-9]{1,3}[ .-]?", text[a:b])[0])) for kind, a, b in spans if kind == "phone")
    gone = np.zeros(len(text) + 1, dtype=np.int64)
    for a, b in codes:
        gone[a:b] = 1
    place = np.arange(len(text) + 1) - np.cumsum(gone) + gone
    kept = "".join(text[a:b] for a, b in zip([0, *[b for _, b in codes]], [*[a for a, _ in codes], len(text)]))
    return kept, [(kind, int(place[a]), int(place[b])) for kind, a, b in spans]


def examples(texts: list[str], seed: int = 4) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of windows with their tags: 0 outside, then first and further characters of each kind."""
    rng = np.random.default_rng(seed)
    x, y, kinds = [], [], []
    for text in texts:
        spans = pattern_spans(text)
        for shown, places in ((text, spans), without_country_codes(text, spans)):
            tags = np.zeros(len(shown), dtype=np.int64)
            for kind, a, b in places:
                tags[a:b] = 2 + 2 * KINDS.index(kind)
                tags[a] -= 1
            numbers = windows(shown)
            x.append(cut(classify(shown), numbers))
            y.append(cut(tags, numbers))
            kinds.append((y[-1].max(axis=1, initial=0) + 1) // 2)
    if not x or not (found := np.concatenate(kinds)).any():
        return
    x, y = np.concatenate(x), np.concatenate(y)
    share = (1 / np.maximum(np.bincount(found), 1))[found]
    for _ in range(STEPS):
        picked = rng.choice(len(x), BATCH, p=share / share.sum())
        yield x[picked], y[picked]


def tagged_spans(text: str, numbers: np.ndarray, tags: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans read off the whole text after every character took the tag of the window it is in the middle of."""
    whole = np.zeros((len(text) // STRIDE + 3) * STRIDE, dtype=np.int64)
    whole[numbers[:, None] * STRIDE + np.arange(STRIDE)] = tags[:, STRIDE // 2 : -(STRIDE // 2)]
    kind = (whole + 1) // 2
    start = (kind > 0) & ((kind != np.roll(kind, 1)) | (whole % 2 == 1))
    ends = np.flatnonzero((kind > 0) & ((kind != np.roll(kind, -1)) | np.roll(start, -1))) + 1
    return [(KINDS[kind[a] - 1], int(a), min(int(b), len(text))) for a, b in zip(np.flatnonzero(start), ends)]


def find_spans(text: str, tagger: Tagger | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Pattern spans and added ones."""
    if not re.search("[0-9@]", text):
        return [], []
    base = pattern_spans(text)
    if tagger is None:
        return base, []
    numbers = windows(text)
    x = cut(classify(text), numbers)
    tags = np.concatenate([tagger.decode(x[i : i + 4096]) for i in range(0, len(x), 4096)])
    free = [s for s in tagged_spans(text, numbers, tags) if all(s[2] <= a or b <= s[1] for _, a, b in base)]
    return base, [s for s in free if passes(s[0], text[s[1] : s[2]])]


SPANS = "array<struct<kind: string, first: int, end: int>>"


def learn(docs: DataFrame) -> Tagger | None:
    """A tagger trained on a bounded sample of texts. One task trains it; only its weights come back."""
    telling = docs.where((F.length("text") <= SAMPLE_CHARS) & F.col("text").rlike(r"@|\+[0-9]|[0-9]\.[0-9]|[0-9]{4}"))
    chosen = telling.select("text").distinct().orderBy(F.xxhash64("text")).limit(SAMPLE_DOCS)

    def fit(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(examples([text for batch in rows for text in batch.column("text").to_pylist()]))
        if batches:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Tagger(1 + 2 * len(KINDS)).fit(batches))], pa.binary())], ["tagger"])

    found = chosen.coalesce(1).mapInArrow(fit, "tagger binary").collect()
    return pickle.loads(found[0]["tagger"]) if found else None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, added)`` for every row of ``docs``: spans found by patterns, and by the tagger besides."""
    tagger = docs.sparkSession.sparkContext.broadcast(learn(docs))
    cell = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("end", pa.int32())]))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, "text"):
            found = [find_spans(text or "", tagger.value) for text in batch.column("text").to_pylist()]
            columns = [pa.array([[dict(zip(("kind", "first", "end"), s)) for s in f[i]] for f in found], cell) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {SPANS}, added {SPANS}")

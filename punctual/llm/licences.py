"""Find licence notices in texts with a suffix automaton of licence wording.

One automaton holds every run of words of all templates. Texts are streamed
through it, which gives at each word the length of the longest template passage
that ends there. Long matches are chained: those of one template that follow each
other in both text and template, with small gaps, form one span, scored by the
share of the template they cover. Templates are the short notices below and the whole
licences in the folder ``licence_texts``, one file for each label; where versions of a licence
share wording, the one that is covered best counts. Short phrases that name a licence are looked up
in the same stream.

Null or empty texts have no words and no labels. Null ids and repeated rows come
back as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from punctual.llm.tokens import Words, pieces, split_words

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of well-known licence notices, by label.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at http www apache org licenses license 2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is "
        "basis without warranties or conditions of any kind either express or implied",
    ],
    "gpl-notice": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation",
        "this work is licensed under the gnu general public license version",
        "you should have received a copy of the gnu general public license along with this program",
    ],
    "mit-notice": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction",
        "released under the mit license",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "bsd-notice": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ],
    "cc-notice": [
        "this work is licensed under a creative commons attribution",
        "licensed under cc by 4.0",
    ],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
}

#: Shortest match, in words, that takes part in a chain, for notices and for whole licences.
MIN_MATCH = 3
MIN_LICENCE_MATCH = 8
#: Largest gap, in words, inside a span; for whole licences, the part of their length that may be missing or added at one place.
MAX_GAP = 5
LICENCE_GAP = 0.05
#: Least share of a template that labels a text.
MIN_COVER = 0.7

#: Lower-cases A-Z and blanks every other ASCII character that is neither letter nor digit.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def _split(text: str) -> list[str]:
    return text.encode().translate(LETTERS).decode().split()


def whole_licences() -> dict[str, str]:
    """The licence texts that come with the library, by label."""
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))}


class LicenceAutomaton:
    """Suffix automaton over several word sequences, with the places in templates for each state."""

    def __init__(
        self, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, licences: dict[str, str] | None = None
    ):
        self.texts = [(label, _split(text)) for label, texts in templates.items() for text in texts]
        self.notices = len(self.texts)
        self.texts += [(label, _split(text)) for label, text in (licences or {}).items()]
        self.phrases = [(_split(phrase), label) for phrase, label in phrases.items()]
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, list[int]]] = [{}]
        for number, words in enumerate([words for _, words in self.texts] + [words for words, _ in self.phrases]):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                if number < len(self.texts):
                    self.ends[state].setdefault(number, []).append(place)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for number, places in self.ends[state].items():
                if self.length[self.link[state]] >= self._least(number):
                    self.ends[self.link[state]].setdefault(number, []).extend(places)
        self.named: list[list[int]] = [[] for _ in self.next]
        whole = {self._state_of(words): number for number, (words, _) in enumerate(self.phrases)}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.named[state] = self.named[self.link[state]] + ([whole[state]] if state in whole else [])
        self.words = sorted({word for transitions in self.next for word in transitions})
        place = {word: i for i, word in enumerate(self.words)}
        self.follows = np.zeros((len(self.words) + 1, len(self.words) + 1), dtype=bool)
        for word, state in self.next[0].items():
            self.follows[place[word], [place[after] for after in self.next[state]]] = True
        self.pairs = [place[words[0]] * len(self.follows) + place[words[1]] for words, _ in self.phrases if len(words) == 2]

    def _least(self, number: int) -> int:
        """Shortest match that counts for a template."""
        return MIN_MATCH if number < self.notices else MIN_LICENCE_MATCH

    def _state_of(self, words: list[str]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _state(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(-1 if copied is None else self.link[copied])
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split_state(self, before: int, word: str, state: int) -> int:
        """The state for the passage ``before`` plus ``word``, cut off from longer ones if need be."""
        if self.length[state] == self.length[before] + 1:
            return state
        shorter = self._state(self.length[before] + 1, state)
        self.link[state] = shorter
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split_state(last, word, self.next[last][word])
        state, before = self._state(self.length[last] + 1), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = state
            before = self.link[before]
        self.link[state] = 0 if before < 0 else self._split_state(before, word, self.next[before][word])
        return state

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """After each word, its place, the automaton's state and the length of the longest template passage ending there."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield place, state, length

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of stretches in which each two words in a row also stand so in a template, and all words as numbers.

        No match of two words or more goes beyond them, or beyond one text. Stretches too short
        for any template are left out, unless they are a phrase.
        """
        known = pc.index_in(words.vocabulary, pa.array(self.words)).fill_null(len(self.words)).to_numpy(zero_copy_only=False)
        numbers = known[words.codes]
        linked = np.zeros(len(numbers) + 1, dtype=np.int8)
        linked[1:-1] = self.follows[numbers[:-1], numbers[1:]]
        linked[words.offsets] = 0
        edges = np.flatnonzero(np.diff(linked))
        starts, ends = edges[::2], edges[1::2] + 1
        useful = (ends - starts >= MIN_MATCH) | np.isin(numbers[starts] * len(self.follows) + numbers[starts + 1], self.pairs)
        return starts[useful], ends[useful], numbers

    def scan(self, stretches: list[tuple[int, list[str]]]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Phrases ``(first word, label)`` and template spans ``(first word, end, label, share covered)`` in stretches of a text."""
        named: list[tuple[int, str]] = []
        chains: dict[int, list[list[int]]] = defaultdict(list)
        for start, words in stretches:
            found = list(self.matches(words))
            for i, (place, state, length) in enumerate(found):
                for phrase in self.named[state]:
                    size = len(self.phrases[phrase][0])
                    if length >= size:
                        named.append((start + place - size + 1, self.phrases[phrase][1]))
                if length >= MIN_MATCH and (i + 1 == len(found) or found[i + 1][2] <= length):
                    for number, places in self.ends[state].items():
                        if length >= self._least(number):
                            self._chain(chains[number], number, start + place + 1 - length, [p + 1 - length for p in places], length)
        spans: list[tuple[int, int, str, float]] = []
        whole: list[tuple[int, int, str, float]] = []
        for number, own in chains.items():
            label, template = self.texts[number]
            good = [(first, end, label, covered / len(template)) for first, end, _, covered in own if covered >= MIN_COVER * len(template)]
            (spans if number < self.notices else whole).extend(good)
        return named, spans + _best_apart(whole)

    def _chain(self, chains: list[list[int]], number: int, first: int, places: list[int], length: int) -> None:
        """Adds a match to the latest chain ``[first word, end, template end, words covered]`` that it continues, or starts one."""
        gap = MAX_GAP if number < self.notices else max(MAX_GAP, int(LICENCE_GAP * len(self.texts[number][1])))
        for last in reversed(chains):
            if first - last[1] > gap:
                break
            for place in places:
                new = max(last[1] - first, last[2] - place, 0)
                if 0 <= first + new - last[1] <= gap and 0 <= place + new - last[2] <= gap and new < length:
                    last[1:] = [first + length, place + length, last[3] + length - new]
                    return
        chains.append([first, first + length, places[0] + length, length])


def _best_apart(spans: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """Spans without those that lie by more than half in one that covers more of its template."""
    kept: list[tuple[int, int, str, float]] = []
    for first, end, label, cover in sorted(spans, key=lambda s: (-s[3], s)):
        if all(2 * (min(end, e) - max(first, f)) <= end - first for f, e, _, _ in kept):
            kept.append((first, end, label, cover))
    return kept


SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
    "spans array<struct<first: long, end: long, label: string, cover: double>>"
)


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, licences: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs`` its word count, the licence phrases and the template spans in its text.

    Spans cover at least ``MIN_COVER`` of their template. ``licences`` are whole texts by
    label, those that come with the library if not given.
    """
    automaton = LicenceAutomaton(templates, licences=whole_licences() if licences is None else licences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = [(t.as_py() or b"").translate(LETTERS) for t in batch.column("text").cast(pa.binary())]
            words = split_words(pa.array(texts, pa.binary()), lower=False)
            phrases: list[list[dict]] = [[] for _ in texts]
            spans: list[list[dict]] = [[] for _ in texts]
            starts, ends, numbers = automaton.stretches(words)
            owners = np.searchsorted(words.offsets, starts, side="right") - 1
            for text, own in groupby(zip(owners.tolist(), starts.tolist(), ends.tolist()), key=itemgetter(0)):
                base = int(words.offsets[text])
                named, found = automaton.scan([(a - base, [automaton.words[n] for n in numbers[a:b].tolist()]) for _, a, b in own])
                phrases[text] = [{"word": w, "label": label} for w, label in sorted(named)]
                spans[text] = [dict(zip(("first", "end", "label", "cover"), s)) for s in sorted(found)]
            kinds = [pa.struct([("word", pa.int64()), ("label", pa.string())]), pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("cover", pa.float64())])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(phrases, pa.list_(kinds[0])), pa.array(spans, pa.list_(kinds[1]))],
                ["doc_id", "n_words", "phrases", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from punctual.llm.licences import PHRASES, TEMPLATES, LicenceAutomaton, scan_licences, whole_licences


def longest_matches(texts: list[list[str]], words: list[str]) -> list[int]:
    """Length of the longest passage of any text that ends at each word, by trying all."""
    passages = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    return [max((n for n in range(1, i + 2) if tuple(words[i + 1 - n : i + 1]) in passages), default=0) for i in range(len(words))]


def test_matching_statistics_equal_brute_force():
    rng = random.Random(2)
    for _ in range(30):
        texts = ["".join(rng.choices("abc", k=rng.randrange(1, 12))) for _ in range(4)]
        automaton = LicenceAutomaton({"t": [" ".join(t) for t in texts]}, {})
        words = rng.choices("abcd", k=60)
        assert [m[2] for m in automaton.matches(words)] == longest_matches([list(t) for t in texts], words)


def test_phrases_and_spans(documents):
    header = "Licensed under the Apache License, Version 2.0."
    texts = {
        1: f"Some code. {header} More code",
        2: "MIT License; the MIT-License, cc BY cc by\x7fby, of the GNU General Public License",
        3: TEMPLATES["mit-notice"][0].replace("free of charge ", "freely "),
        4: "the license of the software is the software",
        5: None,
        6: "",
        7: "éapache license apache licensee " + "of the " * 50_000,
    }
    docs = documents([*texts.items(), (None, header), (1, texts[1])]).withColumn("words", F.lit(1))
    got = {r["doc_id"]: r for r in scan_licences(docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        base = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert got[i]["n_words"] == len(words)
        assert [tuple(p) for p in got[i]["phrases"]] == sorted(base)
    assert {s["label"] for s in got[1]["spans"]} == {"apache-2.0"} == {s["label"] for s in got[None]["spans"]}
    assert [(s["first"], s["label"]) for s in got[3]["spans"]] == [(0, "mit-notice")]
    assert not got[4]["spans"] and not got[7]["spans"]
    assert scan_licences(docs).count() == 9 and scan_licences(docs.limit(0)).count() == 0


def test_whole_licences_with_changes(documents):
    # Licence texts in which the test swaps words and leaves a sentence out.
    rng = random.Random(4)
    licences = whole_licences()
    changed = {}
    for i, text in enumerate(licences.values()):
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 100):
            words[at] = "changed"
        del words[len(words) // 2 : len(words) * 52 // 100]
        changed[i] = "Some words before. " + " ".join(words) + " And some after."
    quoted = " ".join(licences["gpl-2.0"].split()[500:560])
    rows = [*changed.items(), (100, quoted), (101, f"{changed[0]} {changed[1]}")]
    got = {r["doc_id"]: {s["label"] for s in r["spans"] if s["label"] in licences and s["end"] - s["first"] > 100} for r in scan_licences(documents(rows)).collect()}
    assert [got[i] for i in changed] == [{label} for label in licences]
    assert got[100] == set() and got[101] == set(list(licences)[:2])

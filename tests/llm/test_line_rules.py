from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from punctual.llm.line_rules import judge_documents, line_fails


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_counts_equal_brute_force(documents):
    rng = random.Random(4)
    texts = [None, "", " \n ", "é 🎈 x", "a b c d e f g h " * 5, "same words here\n\x0bsame words here\nsame words here"]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "c#", "é|", "d"]) + rng.choice([" ", " ", "\t", "\n", "  "]) for _ in range(rng.randrange(60))))
    docs = documents(list(enumerate(texts))).withColumn("n_words", F.lit("own"))
    rows = judge_documents(docs).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


def test_verdicts(documents):
    def prose(start: int) -> str:
        return " ".join(f"word{start + i}" for i in range(30)) + "."

    page = [
        (1, "\n".join(prose(30 * i) for i in range(5))),
        (2, " | ".join(f"entry{i}" for i in range(80)) + "\n" + prose(0)),
        (3, " ".join(f"word{i}%%%" for i in range(80)) + "\n" + prose(0)),
        (4, " ".join(f"LOUD{i}!!" for i in range(80))),
        (5, "\n".join(f"entry{i}" for i in range(60))),
        (6, prose(0) + "\nAccept cookies now.\n" + prose(40)),
        (7, "\n".join([f"We use of cookies {i} on every one of these pages, read more." for i in range(20)])),
        (None, prose(0)),
        (None, prose(0)),
        (8, " ".join(f"long{i}" for i in range(40_000)) + "."),
    ]
    rows = judge_documents(documents(page)).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in rows) == [
        *[(str(i), i in (1, 6, 8)) for i in range(1, 9)], ("None", True), ("None", True),
    ]
    assert judge_documents(documents(page).limit(0)).count() == 0


def test_failing_lines_are_removed(documents):
    prose = "The river rose in the night and the bridge was closed until noon."
    texts = {1: f"Home\n{prose}\n\nAccept cookies now.\n  {prose}\n### $$$ %%%\n", 2: f"{prose}\r\n\n{prose}", 3: "Menu", 4: None}
    rows = judge_documents(documents([*texts.items()]).withColumn("clean_text", F.lit("own"))).collect()
    assert {r["doc_id"]: r["clean_text"] for r in rows} == {1: f"{prose}\n\n  {prose}\n", 2: texts[2], 3: "", 4: ""}


def test_menus_fail_and_plain_sentences_pass(spark):
    menus = ["Home | About | Contact", "Home About Us Products Contact Us", "News • Sport • Weather • Travel tips", "Accept cookies now.", "$$$ ### !!!", "Click here to read more."]
    sentences = [
        "Prices rose 5% in May & 7% in June.",
        "It costs $5!",
        "We paid $5 for 20% more!",
        "The new privacy policy was debated in parliament on Monday.",
        "Anna Maria Weber met Jan Novak in Berlin.",
        "the line goes on without an end",
    ]
    lines = spark.createDataFrame([(x,) for x in menus + sentences], "line string")
    failed = {r["line"] for r in lines.where(line_fails(F.col("line"))).collect()}
    assert failed == set(menus)

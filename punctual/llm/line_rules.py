"""Line-first quality rules for documents, in built-in functions only.

Every line is judged by itself: lines of symbols or shouting, menus and stray
fragments, and page boilerplate fail. Amounts, percentages and a lone ``&`` aren't
counted as symbols, and a boilerplate phrase fails a line only if it is most of it. They are removed from the text; blank lines
stay. A document is rejected if the failing lines hold too much of its text. It is
also rejected if it is very short or repeats itself, which the counts in the result
let a reader check.

A null or empty text has no words, fails and is rejected. Null ids and repeated
rows come back as they are; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import free_name

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: A document with fewer words, or a larger share of them in repeated windows, fails at once.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Share of its words that a document may lose to failing lines.
MAX_LOST = 0.3

#: Phrases of page furniture; a line fails if they are half of it or more.
BOILERPLATE = (
    "accept cookies|all rights reserved|click here|cookie policy|enable javascript|log in|privacy policy|read more|"
    "share this|sign in|sign up|skip to content|subscribe to|terms of service|terms of use|use of cookies"
)
#: A shorter line must end like a sentence, else it is taken for a menu entry or fragment.
FRAGMENT_WORDS = 4
#: A line of at most this many words in capitals that doesn't end like a sentence is taken for a menu.
MENU_WORDS = 12
#: Characters between the entries of a menu, and the most words of an entry.
SEPARATORS = "|•·»›"
ENTRY_WORDS = 3
#: Symbols that belong to running text.
IN_TEXT = r"\$(?=[0-9])|(?<=[0-9])[%$]|(?<= )&(?= )"
SENTENCE_END = r"[.!?:;…。！？\"'”»)][\x20\x09-\x0D]*$"


def words_of(text: Column) -> Column:
    """Array of the words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` stand in ``text``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def has_words(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def line_fails(line: Column) -> Column:
    """Whether a line with words breaks a punctuation, navigation or boilerplate rule."""
    words = F.size(words_of(line))
    too_many = lambda marks: marks * 5 > words + 5
    separators = count_of(line, SEPARATORS)
    capitals = F.regexp_count(line, F.lit(r"(?<![^\x20\x09-\x0D])\p{Lu}"))
    phrases = rf"\b({BOILERPLATE})\b"
    lower = F.lower(line)
    return (
        (too_many(count_of(line, SYMBOLS + "!")) & too_many(count_of(F.regexp_replace(line, IN_TEXT, ""), SYMBOLS + "!")))
        | ((separators > 1) & (words - separators <= ENTRY_WORDS * (separators + 1)))
        | ((words <= MENU_WORDS) & ~line.rlike(SENTENCE_END) & ((words < FRAGMENT_WORDS) | (capitals * 5 >= words * 4)))
        | (lower.rlike(phrases) & (F.length(F.regexp_replace(lower, phrases, "")) * 2 <= F.length(line)))
    )


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that are found twice or more; ``windows`` has the sorted (hash, place) of each window."""
    twice = F.filter(
        windows,
        lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"]).eqNullSafe(True) | (F.get(windows, i + 1)["hash"] == w["hash"]).eqNullSafe(True),
    )
    places = F.array_sort(F.transform(twice, lambda w: w["place"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    add = lambda seen, at: F.struct(at.alias("last"), (seen["total"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("total"))
    return F.aggregate(places, start, add, lambda seen: seen["total"])


def judge_documents(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with ``clean_text`` (the text without failing lines) for its text, the counts, ``base_failed``, ``n_lost_words`` (words in failing lines) and ``kept``."""
    text, words, lines, hashes = (free_name(docs, x) for x in ("_text", "_words", "_lines", "_hashes"))
    n = F.col("n_words")
    window = lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    sorted_windows = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    own = [c for c in docs.columns if c not in ("text", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_lost_words", "kept")]
    split = docs.select(*own, F.coalesce("text", F.lit("")).alias(text)).withColumn(words, words_of(F.col(text)))
    counted = (
        split.withColumn("n_words", F.size(words).cast("long"))
        .withColumn(lines, F.filter(F.split(text, "\n"), has_words))
        .withColumn(hashes, F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), window)))
    )
    lost = F.aggregate(lines, F.lit(0), lambda total, line: total + F.when(line_fails(line), F.size(words_of(line))).otherwise(0))
    passing = F.filter(F.split(text, "\n"), lambda line: ~has_words(line) | ~line_fails(line))
    measured = counted.select(
        *own,
        F.array_join(passing, "\n").alias("clean_text"),
        n,
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        count_of(F.col(text), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), sorted_windows).alias(hashes),
        lost.cast("long").alias("n_lost_words"),
    )
    return (
        measured.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col(hashes)), F.lit(0)).cast("long"))
        .withColumn("base_failed", (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= max_lost * n))
        .drop(hashes)
    )

"""Small tables that the tests of the text operators build."""

from __future__ import annotations

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

#: Odd texts made up for the tests: empty, blank, unusual white space, marks, special-token names, one long run.
ODD_TEXTS = [
    None, "", " ", "\n\n  a", "one  two\t \nthree ", "a\xa0 b  c", "\x1c!\x1c x", "é ́", "<|endoftext|> it's", "\r\n\r\nEnd.",
    "漢字 🙂 ſtraße İ", "x" * 3000, "ab" * 2000 + " " * 50 + "!" * 700, "The quick brown fox, THE QUICK!! brown's  fox.",
]


def documents(spark, texts, lang="en"):
    """A documents table with ids from 0 and one further column whose name clashes with result columns."""
    rows = [(i, text, lang, "made-up", len(text or ""), "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT + ", start string").repartition(2)

"""Small collections made up for the tests, with the rows that tend to break things."""

from __future__ import annotations

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, kept string, size string, rank string, `group` string"


def documents(spark, texts, schema=SCHEMA):
    """One row for each (doc_id, text, source); the further columns have names that the operations use themselves."""
    rows = [(i, t, "en", s, 0, "k", 1, "x", "s", "r", "g") for i, t, s in texts]
    return spark.createDataFrame(rows, schema)


ODD = [
    (1, PROSE, "a"),
    (2, PROSE.replace(" ", " \t\n "), "a"),
    (3, PROSE + " bank", "b"),
    (4, None, None),
    (5, "", "b"),
    (6, " \n ", "a"),
    (7, "one", None),
    (8, "one two", "b"),
    (8, "one two", "b"),  # a repeated row
    (8, "another text under a repeated id", "b"),
    (None, "a text without an id", "a"),
    (None, PROSE, "a"),
    (9, "ÀÉ ß 中文 \x1c \x85 x", "a"),
    (10, (PROSE + " ") * 400, "c"),
]

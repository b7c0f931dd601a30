"""Small document tables with the rows that break careless code."""

import pytest

#: Columns that operators might use inside; an input may well have them too.
CLASHING = ("row_id", "text_key", "digest", "key_id", "key_text", "words", "seed", "fingerprint", "x", "score", "held_out")


def documents(spark, rows):
    """Documents from (doc_id, text), with further columns of clashing names."""
    names = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *CLASHING) for i, t in rows], f"doc_id long, text string, {names}")


ODD_ROWS = [
    (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "one two three four five"),
    (6, "word " * 60_000), (7, "x" * 300_000), (8, "é" * 10 + " 12 34 " * 2_000), (9, "<|endoftext|> a@b.c"),
    (10, "Ünï çødé \U0001F600 text, twice. Ünï çødé \U0001F600 text, twice."),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, blank, very long and repeated texts, a null id and repeated rows."""
    return documents(spark, ODD_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, blanks, copies, repeats, long texts and extra columns with clashing names."""
    words = [f"w{i * 7919 % 997}" for i in range(3000)]
    long = " ".join(words)
    passage = " ".join(words[100:240])
    texts = [
        None, "", "   \n\t", "one", "one two", "One  TWO", "a a a a a a a a a a", "!!! ***", "€ñß " * 300,
        long, long, long + " tail", " ".join(words[:60]), " ".join(words[:60]) + " changed", passage + " first end", "other start " + passage,
        "x" * 1000, "y" + "x" * 399, "line.\nline.\n\nline.\nother | a | b | c\n" * 3, " ".join(words[500:700]).upper(), " ".join(words[500:700]), "<|endoftext|> # $ % & | < >",
    ]
    rows = [(i, t, f"lang{i % 2}", i) for i, t in enumerate(texts)] + [(9, long, "lang1", 9), (None, "a row without an id", None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, doc string, k1 int")

"""Small made-up documents with odd rows, shared by the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiéß") for _ in range(rng.randint(1, 7))) for _ in range(n))


def documents(spark, texts):
    """One row a text; every document also has a column that operators add themselves."""
    rows = [(i, t, "en", f"host{i % 3}" if i % 5 else None, None, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    a, b = prose(80, 1), prose(80, 2)
    words = a.split()
    near = " ".join([*words[:40], "changed", *words[41:]])
    return [a, a, near, a.upper().replace("É", "é"), b, None, "", " \n\t ", "one two", "One  two", "one two three four", prose(3000, 3), (b + "\n") * 3, "x" * 50_000, "the " * 500]

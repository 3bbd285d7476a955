"""Small invented corpora for tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, component string, first string"


def prose(seed, words=120):
    """Invented words, different for every seed."""
    made = random.Random(seed)
    return " ".join("".join(made.choice("bdfgklmnprst") + made.choice("aeiou") for _ in range(made.randint(1, 3))) for _ in range(words))


def documents(spark, texts, first_id=1):
    """A documents table with extra columns whose names operators also use."""
    rows = [(first_id + k, text, None, "web", None if text is None else len(text), "x", "y", "z") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Null, empty, blank, one word, signs only, beyond ASCII, and one very long text.
ODD_TEXTS = [None, "", " \n\t ", "word", "?!.", "Ünï çödé Ωμέγα слово 漢字", prose(99, 60_000)]

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="session")
def table(spark):
    """Builds a small documents table from (doc_id, text) pairs; its last column clashes with result names."""
    def build(rows):
        return spark.createDataFrame([(i, text, "en", "made-up", len(text or ""), "extra") for i, text in rows], SCHEMA)
    return build


def prose(seed: int, n: int) -> str:
    """Made-up words without repeats, different for each seed."""
    import random
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Rows that every text operator must take: NULLs, empty and blank texts, copies, repeated rows, a long text."""
    long_text = prose(1, 20_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(2, 120)), (6, prose(2, 120)), (6, prose(2, 120)),
            (None, prose(3, 80)), (None, None), (7, long_text), (8, "é" * 150 + " ü"), (9, "a " * 300),
            (10, prose(4, 60) + "\n" + prose(5, 60)), (11, prose(5, 60) + "   " + prose(6, 40))]

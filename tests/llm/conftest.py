import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, _key string, _row int, chunk int"


def prose(seed: int, words: int = 60) -> str:
    """Made-up words that differ from seed to seed."""
    return " ".join(f"w{(seed * 7919 + k * 104729) % 99991:05d}" for k in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls in every column, empty and long texts, repeats and extra columns."""
    base = prose(1)
    texts = [base, base, base + " end", base.upper(), None, "", "   ", "one", prose(2, 30_000), prose(3), prose(4) + "\n" + prose(4),
             "é\U0001f600 " * 40, base]
    rows = [(k, text, ("en", "de", None)[k % 3], ("a", None, "b")[k % 3], len(text or ""), "x", None, k, 1) for k, text in enumerate(texts)]
    rows += [rows[0], rows[9], (None, base, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

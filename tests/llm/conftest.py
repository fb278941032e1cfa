import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0) for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd(table):
    """Null and empty texts, a null key, repeated rows, one very long line, and characters of every kind. Made up."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    return table([(1, None), (2, ""), (3, "one"), (3, "one"), (None, "no key here"), (5, long), (6, " \t\n\x0b "), (7, "a  b ▁c"),
                  (8, "é ΣΑΣ. 漢字 \U0001f600 \x00 <|endoftext|>x"), (9, None, None), (10, "\n\n  x\r\n")])

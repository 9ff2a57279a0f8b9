import os

import pytest

from pricelake.session import import_on_workers


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def odd_docs(spark):
    """Made-up documents: null and empty values, equal rows, an extra column named like a result."""
    import_on_workers(spark)
    long = " ".join(f"word{i % 700} und{i}" for i in range(3000))
    texts = [None, "", " \n\t", "a", "a b", "One two three four five six.\nSeven eight nine ten", "one two three four five six.\nseven eight nine ten", long, long + " end", long, "ça vä 日本語 <|endoftext|> x", "x  y\n\nz "]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, n_tokens int")

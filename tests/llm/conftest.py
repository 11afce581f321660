"""Documents made up for the tests, with every oddity the corpus jobs promise to handle."""

import os

import pytest

# Columns whose names the jobs use inside or return.
CLASHING = (
    "n_words", "n_tokens", "language", "benchmark_overlap", "document", "class_id", "band", "host", "notice",
    "quality_words", "shard", "left", "component", "similarity", "copies", "slice",
)

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"{c} string" for c in CLASHING
)

PROSE = (
    "the quick river runs past an old stone mill and turns its wheel for the people of that small town "
    "who bring their grain to be ground and carry the flour home in sacks on their backs while children "
    "play along the banks with boats of bark and the miller counts coins in a room above the noise of water"
)


def document_rows(texts):
    """Rows from (doc_id, text) pairs."""
    return [(i, t, "en" if t else None, None, len(t) if t else None, *["x"] * len(CLASHING)) for i, t in texts]


ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, PROSE), (6, PROSE), (7, PROSE.upper() + "!"),
    (8, "été über niño 漢字 🎉 \x00 <|endoftext|> it's"), (9, (PROSE + "\n") * 300), (10, "a" * 50_000),
    (11, "###$$$"), (12, PROSE), (12, PROSE), (None, PROSE), (None, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(document_rows(ODD_TEXTS), DOC_SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


@pytest.fixture(scope="session")
def sample_docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer_json():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read

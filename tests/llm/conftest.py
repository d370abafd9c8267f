import os

import pytest

# Columns that a table may have besides its own, under names the operators use inside.
CLASHING = "'x' AS row, 'y' AS doc, 3 AS id, 'z' AS digest, 'w' AS words, 1 AS band, 2 AS tokens, 'v' AS first"
DOCUMENTS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture
def write_documents(spark, work):
    """Write made-up documents, given as (id, text, lang, source) or shorter, and read them back."""
    def write(rows):
        filled = [(*r, *[None] * (4 - len(r))) for r in rows]
        table = spark.createDataFrame(filled, DOCUMENTS).selectExpr("*", *CLASHING.split(", "))
        path = f"{work}/documents-{len(os.listdir(work))}.parquet"
        table.repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return write


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public tokenizer's file, by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of made-up words, the same for the same seed."""
    def write(seed, sentences=12, words=9):
        import random
        draw = random.Random(seed)
        syllables = "ba be bi da de di ka ko lu ma mi no ra re sa so ta ti vu za".split()
        return " ".join(
            " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."
            for _ in range(sentences))
    return write

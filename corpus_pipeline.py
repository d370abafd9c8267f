"""From raw documents to training tokens, in stages that are each written out before the next.

Every stage takes the documents its predecessor kept and returns those it keeps, with the same
columns; the last returns their tokens.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm import exact, language, links, mixing, near, pieces
from riverbed.llm.queries import MIXTURE, domain_of, text_tokens, vocabulary
from riverbed.session import new_work_dir
from riverbed.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; those without a letter go."""
    model = language.fit_pieces(docs.where(~language.held_out()), vocabulary("piece_bpe_32k.model"))
    found = language.identify(links.placed(docs, "doc_id", "text"), model, id_col="row")
    return links.without(docs, "doc_id", "text", found.where(found.lang_pred == language.UNDETERMINED))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_copies(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose sources meet the target weights, each used once."""
    return mixing.mix(docs, replace(MIXTURE, max_epochs=1), domain_of(), text_tokens(spark)).select("doc.*")


def training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return pieces.encode_documents(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("mixture", target_mixture),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the tokens."""
    docs, work = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

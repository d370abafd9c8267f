"""The corpus operators on tables of documents, conversations, pages and vectors.

Each job takes a session and a folder of Parquet tables.  Vocabulary files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import (
    chat,
    exact,
    fill_middle,
    language,
    main_text,
    mixing,
    near,
    negatives,
    passages,
    pieces,
    token_counts,
    vectors,
    warc,
)
from riverbed.session import new_work_dir
from riverbed.sources.tables import read_table

# Target shares of a general training set; sources weigh alike within a language.
MIXTURE = mixing.Mixture(
    weights={"web": 0.5, "reference": 0.3, "forum": 0.2}
    | {f"{domain}/{lang}": share for domain in ("web", "reference", "forum")
       for lang, share in (("en", 0.55), ("de", 0.15), ("es", 0.15), ("fr", 0.15))},
    budget_share=0.8, max_epochs=4)


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def domain_of(source: str = "source") -> Column:
    """The domain of a numbered source: three in five are web crawls, one in five forums."""
    number = F.pmod(F.regexp_extract(source, r"(\d+)$", 1).try_cast("bigint"), F.lit(5))
    return F.when(number < 3, "web").when(number == 3, "reference").when(number == 4, "forum")


def text_tokens(spark: SparkSession) -> Column:
    """Tokens of the column ``text``, as the SentencePiece vocabulary counts them."""
    return pieces.token_count(spark, F.col("text"), vocabulary("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents each document belongs to, named by its least id."""
    found = near.find_near_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("row.id").alias("doc_id"), F.col("first.id").alias("group_id"), "group_size",
                        (F.col("row") == F.col("first")).alias("kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all with its text, white space aside."""
    found = exact.find_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("row.id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
                        (F.col("row") == F.col("first")).alias("kept"), F.col("digest").alias("text_sha256"))


def paragraph_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every paragraph of every document, each document encoded once as a whole."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the formatted text says."""
    return chat.formatted_digest(chat.format_conversations(conversations))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training set of target proportions, with the epoch each is used in."""
    docs, work = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "token-counts")
    # Counted once and written down: choosing documents then needs no texts.
    docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"), text_tokens(spark).alias("tokens")).write.parquet(work)
    mixed = mixing.mix(spark.read.parquet(work), MIXTURE, domain_of(), F.col("tokens"), text_col="text_hash")
    return mixed.select("doc.doc_id", *mixing.LEVELS, "tokens", "epoch")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_pieces(docs.where(~language.held_out()), vocabulary("piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage of an earlier one, with what is left of their text."""
    return passages.remove_repeats(read_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = pieces.encode_documents(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding with others of nearly its direction, and the group they form."""
    return vectors.find_near_vectors(read_table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    files = warc.write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(files).select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and the like."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def middle_last_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document turned into a fill-in-the-middle text, and of the text rebuilt from it."""
    made = fill_middle.fill_middle(read_table(spark, tables_dir, "documents"))
    whole = fill_middle.restored(F.col("form"), F.col("output"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(whole, 256).alias("restored_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding and each of its best positives."""
    return negatives.mine_negatives(embeddings, F.col("vec_id") % 50 == 0)

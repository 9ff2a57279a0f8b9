"""Ready-to-run jobs over a folder of Parquet tables (<name>.parquet).

Each takes a session and the folder and returns a DataFrame. Tokenizer files
are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import alignment, archives, languages, mixing, packing, parity_join, personal_data, quality_rules, ranking, token_files, tokens, vector_codes
from pricelake.session import import_on_workers, scratch_path

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    import_on_workers(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(id_col: str, parts: int) -> Column:
    """The part, out of `parts`, that a document's id puts it in."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return parity_join.near_duplicates(_table(spark, sf_dir, "documents"), n_words=3, percent=90)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into bit-packed files, and list what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, _tokenizer_path())
    return token_files.read_token_files(spark, path)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_codes.near_vectors(_table(spark, sf_dir, "embeddings"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out."""
    found = ranking.quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), _part("id", 4) != 2)
    return found.select("doc_id", F.coalesce(_part("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mixture(_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of all documents, and whether the quality rules keep them."""
    return quality_rules.judge(_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return tokens.count_tokens(_table(spark, sf_dir, "documents"), _tokenizer_path())


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 words."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold personal data."""
    return personal_data.personal_data(_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out."""
    docs = _table(spark, sf_dir, "documents")
    found = languages.identify(docs, languages.learn(docs.filter(_part("doc_id", 3) != 1)))
    return found.select("doc_id", F.coalesce(_part("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "mixture")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages into web archives, and list what the archives hold."""
    path = scratch_path(spark, "archives")
    archives.write_archives(_table(spark, sf_dir, "pages"), path)
    return archives.archived_pages(spark, path)


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which tokens of two vocabularies stand for the same text, in all documents."""
    return alignment.align_tokens(_table(spark, sf_dir, "documents"), _tokenizer_path(), _tokenizer_path(PIECES))

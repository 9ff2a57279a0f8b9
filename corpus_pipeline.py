"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept,
and the folder of tables, and returns documents with the same columns; the
last returns sequences. `run` writes every stage's result to the shared folder
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import mixing, packing, parity_join, personal_data, quality_rules
from pricelake.llm.stage import staged
from pricelake.session import import_on_workers


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a text that has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Rows of one id stay or go together."""
    import_on_workers(spark)
    verdicts = quality_rules.judge(docs)
    return docs.join(verdicts.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its five-word shingles."""
    import_on_workers(spark)
    groups = parity_join.near_duplicates(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    import_on_workers(spark)
    return _measured(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share of the words."""
    return _measured(mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 words, no two of one id together; near duplicates are gone by now."""
    import_on_workers(spark)
    return packing.pack_documents(docs, cluster_col="doc_id")


STAGES = [
    ("quality_rules", keep_sound),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs

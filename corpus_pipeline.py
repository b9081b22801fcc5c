"""Prepares a text corpus for training, in five steps over whole documents.

Toxic documents go, one document of each near-duplicate group stays, personal data is masked, sources are
mixed to their target weights, and the mix is tokenized. Every step's result is written as Parquet and read
back, so that a lost executor never costs more than the step at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import bpe, mixing, near_duplicates, personal_data, toxicity
from ridelake.llm.staging import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on ``folder``'s ``labels`` doesn't find toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with addresses and numbers in their texts replaced by their kind."""
    masked = personal_data.find_personal_data(docs).withColumn("text", F.col("masked"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as its source's weight asks for."""
    return mixing.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in the mix."""
    encoded = bpe.encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to ``folder``'s ``documents`` and return the tokenized mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stored(step(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

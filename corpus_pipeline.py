"""Turns raw documents into packed training sequences, stage by stage.

Low-quality texts go, one text of each group of near copies stays, repeated
passages are cut out, sources are mixed to their target weights, and the result
is tokenized and packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.near_copies import near_copy_classes
from fizzledger.llm.packing import pack_texts
from fizzledger.llm.quality import score_quality
from fizzledger.llm.repeated_passages import remove_repeats
from fizzledger.llm.source_mixing import mix_sources


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look more like those labelled 0 than like those labelled 1."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    poor = score_quality(docs, labels).where("score < 0.5").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows that repeat id and text stay once."""
    copies = near_copy_classes(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that occur more than once; a letter cut in half becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return remove_repeats(docs).withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lift small sources: each weighs as the square root of its size."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results go to a new folder under ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

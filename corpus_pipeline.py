"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept: poor texts go, one document of each
group of near-duplicates stays, documents that hold benchmark questions go, personal
data is blanked out, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.llm.decontamination import drop_contaminated
from parcelworks.llm.packing import pack_documents
from parcelworks.llm.pii import redact_personal_data
from parcelworks.llm.quality import drop_low_quality
from parcelworks.llm.simhash import drop_near_duplicates
from parcelworks.llm.tokens import read_tokenizer
from parcelworks.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_copies),
    ("personal data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

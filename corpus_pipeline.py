"""Turn the stored documents into a training corpus, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps; what it
returns is written as Parquet and read again by the next one.  The last stage adds ``copy``,
which numbers the copies that the mix takes of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlytics.llm.credentials import mask_credentials
from roamlytics.llm.decontaminate import drop_leaking
from roamlytics.llm.language_id import keep_identified
from roamlytics.llm.mixing import take_mix
from roamlytics.llm.set_join import drop_similar
from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which no language makes up half."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_similar(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaking(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return mask_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take as many copies of each document as its source's share of the words allows."""
    return take_mix(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents stored under ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

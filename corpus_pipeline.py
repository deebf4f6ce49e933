"""From raw documents to packed training sequences, in stages that are each written and
read again, so that a stage starts from files and can be run anew by itself."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pinloom.llm import credentials, decontaminate, near_copies, packing, toxicity
from pinloom.llm.work import shared_folder, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.drop_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without credentials that look live."""
    return credentials.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_copies), ("decontamination", drop_leaks),
          ("secrets", redact_secrets), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stages on the documents of a folder of tables. What each stage returns is
    kept as Parquet in a new folder under the shared one."""
    docs, out = table(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs

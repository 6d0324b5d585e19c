"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenise.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the input tables.  ``run``
applies all of them to the ``documents`` table; every result is written as
Parquet to the shared scratch folder and read again by the next step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.decontaminate import drop_benchmark_leaks
from lendspark.llm.exact import drop_exact_duplicates
from lendspark.llm.pieces import coded_pieces, default_model, load_transducer
from lendspark.llm.quality import drop_low_quality
from lendspark.llm.simhash import drop_near_duplicates
from lendspark.llm.text import read_table
from lendspark.session import ensure_checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return drop_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids and the text that these decode to."""
    coded = coded_pieces(spark, load_transducer(default_model()))("text")
    return docs.withColumns({"piece_ids": coded["ids"], "decoded": coded["decoded"], "n_pieces": F.size(coded["ids"])})


STAGES = [
    ("quality", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all steps."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        path = f"{folder}/{number}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes what the one before kept; all but the last return the columns
of ``documents``.  ``run`` writes each result below the session's output root
and reads it back, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontamination import find_contamination
from shopflow.llm.language import UNKNOWN, identify_languages, train_language_model
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.packing import pack_documents
from shopflow.llm.repeated_sentences import remove_repeated_sentences
from shopflow.session import dataset_dir


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have no language; the others get the one that their words have.

    If no document names its language, there is none to learn, and all that have letters stay.
    """
    model = train_language_model(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(documents, model)
    named = (found.where((F.col("lang_pred") != UNKNOWN) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("named_id")).agg(F.min("lang_pred").alias("named_lang")))
    kept = documents.join(named, F.col("doc_id") == F.col("named_id"), "left").where(
        F.col("named_id").isNotNull() | F.col("doc_id").isNull() & F.col("text").rlike(r"\p{L}"))
    return kept.select(*[F.coalesce("named_lang", "lang").alias("lang") if c == "lang" else F.col(c)
                         for c in documents.columns])


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and rows without an id."""
    groups = near_duplicate_groups(documents)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def drop_repeated_sentences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take out sentences that earlier documents have, and documents of which nothing is left."""
    cleaned = remove_repeated_sentences(documents).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        .select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    found = find_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    bad = found.where("contaminated").select("doc_id").distinct()
    return documents.join(bad, "doc_id", "left_anti").select(*documents.columns)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(documents, "word_bpe_49k.json")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated sentences", drop_repeated_sentences),
    ("benchmark text", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{dataset_dir(spark, folder, 'corpus')}/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{target}/{number}-{name.replace(' ', '-')}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents

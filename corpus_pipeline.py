"""From raw documents to packed training sequences, in stages that build on one another.

Each stage takes (spark, documents so far, folder of the tables) and returns what is left of them;
the last one returns the packed pieces. Between stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.jaccard_join import one_of_each_group
from lotlens.llm.packing import default_ranks, pack_documents
from lotlens.llm.passages import remove_repeated_passages
from lotlens.llm.personal_data import mask_personal_data
from lotlens.llm.storage import store
from lotlens.llm.toxicity import fit_examples, toxicity_scores

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _counted(docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    toxic = toxicity_scores(docs, fit_examples(docs, labels)).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each_group(docs).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; a text of which nothing is
    left goes."""
    cut = remove_repeated_passages(docs, keep=("lang", "source", "n_chars"))
    return _counted(cut.where("n_kept > 0 or n_words = 0"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _counted(mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

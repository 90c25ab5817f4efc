"""From raw documents to training sequences, in stages that each work on what the one before kept.

``run(spark, tables_dir)`` writes each stage's result as Parquet in the shared
work folder and reads it again for the next.  A stage takes the session, its
documents and the folder of all tables, and returns documents with the same
columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.llm.language import UNKNOWN, fit_languages, identify_languages
from carflow.llm.packing import pack_documents
from carflow.llm.quality import score_quality
from carflow.llm.queries import quality_model, tokenizer_file
from carflow.llm.repeats import repeated_passages, without_passages
from carflow.llm.shingle_join import similar_documents
from carflow.llm.tables import materialize, read

LEAST_CERTAIN = 0.4  # share of a text's language in the likelihood of its words
LEAST_QUALITY = 0.4  # probability of good quality; under a half, as good short texts are less certain


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that others of known language teach; a null language is filled in.

    Texts that are null, have no letter or fit no language go.  If no language
    is known at all, those with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, doesn't find poor."""
    scored = score_quality(docs, quality_model(spark, tables_dir), metadata=("n_chars",))
    return scored.filter(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id; rows without an id stay."""
    others = similar_documents(docs).filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    if docs.groupBy("doc_id").count().filter("doc_id is not null and count > 1").isEmpty():
        return kept
    return kept.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.filter("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that a document with a smaller id has; those with nothing else go."""
    cut = without_passages(docs, materialize(repeated_passages(docs), "passages"))
    return cut.filter(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("languages", with_known_language),
    ("quality", of_good_quality),
    ("near_copies", without_near_copies),
    ("passages", without_repeated_passages),
    ("sequences", as_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, beginning with the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs

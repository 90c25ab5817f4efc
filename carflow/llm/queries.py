"""The jobs of this package over the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.llm.bpe import encode_texts
from carflow.llm.language import LanguageModel, fit_languages, identify_languages
from carflow.llm.manifest import audit, row_digest
from carflow.llm.near_vectors import near_duplicate_vectors
from carflow.llm.neighbours import nearest
from carflow.llm.packing import pack_documents
from carflow.llm.page_text import main_text
from carflow.llm.quality import QualityModel, fit_quality, sample_labels, score_quality
from carflow.llm.repeats import repeated_passages
from carflow.llm.search import rank_documents
from carflow.llm.shingle_join import similar_documents
from carflow.llm.tables import read
from carflow.llm.warc import archive, read_pages

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_file())


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the text decoded from them."""
    decoded = encode_texts(read(spark, tables_dir, "documents"), tokenizer_file(), decode=True)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def held_out() -> Column:
    """A third of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Learned from labelled documents that aren't held out."""
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality").dropna().filter(~held_out())
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    return fit_quality(docs.join(F.broadcast(sample_labels(labels)), "doc_id"), metadata=("n_chars",))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, from a model that held-out documents didn't teach."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, quality_model(spark, tables_dir), metadata=("n_chars",))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def language_model(spark: SparkSession, tables_dir: str) -> LanguageModel:
    """Learned from documents of known language that aren't held out."""
    return fit_languages(read(spark, tables_dir, "documents").filter(~held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from a model that held-out documents didn't teach."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = identify_languages(docs, language_model(spark, tables_dir))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    table = read(spark, tables_dir, "embeddings")
    return nearest(table, table.filter("vec_id % 50 = 0"), k=5)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of 0.85 or more of their sets of four neighbouring words."""
    return similar_documents(read(spark, tables_dir, "documents"), percent=85, words=4)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stand in more than one document, with the document that keeps each."""
    return repeated_passages(read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to web archives, found again by the archives' index and read back."""
    pages = read(spark, tables_dir, "pages")
    return read_pages(pages, archive(pages))


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs that all documents belong to the corpus, put to the test with changed ones.

    Where 7 divides the CRC-32 of a document's id, its number of characters is
    changed by one before the check, which must then fail.
    """
    docs = read(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0,
                     row_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"]))
    rows = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"),
                       row_digest(["doc_id", "source", "lang", "n_chars", "text"]).alias("leaf"), changed.alias("claim"))
    return audit(rows).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                              F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return main_text(read(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")

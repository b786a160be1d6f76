"""The corpus operators over the stored tables, with production parameters.

Each function takes the session and the folder of the tables and returns a
DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.llm import languages, mixing, near_copies, pieces, private_data, quality, rules, token_files, top_k, toxicity, vectors
from pushyield.llm.batches import split_bucket
from pushyield.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(file: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality(documents, table(spark, folder, "labels"))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", (split_bucket("doc_id") == 0).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from labels outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (split_bucket("doc_id") == 0).alias("held_out"), "score", "predicted", "passages")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    model = pieces.load_pieces(vocabulary("piece_bpe_32k.model"))
    return pieces.encode_pieces(table(spark, folder, "documents"), model, decoded=True)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class of every document by two-word shingles at a similarity of 0.8."""
    return near_copies.near_copies(table(spark, folder, "documents"), words=2, percent=80)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    documents = table(spark, folder, "documents")
    return private_data.find_private_data(documents, private_data.fit_span_classifier(documents))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every vector at a cosine of 0.9."""
    return vectors.near_vectors(table(spark, folder, "embeddings"), least=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from rows outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    found = languages.identify_languages(documents, languages.fit_languages(documents))
    return found.select("doc_id", (split_bucket("doc_id") == 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to coded files and describe each document from what the files hold."""
    files = run_folder(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), files, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, files, with_ids=False)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of sources with weights 3, 1, 2 and one and a half times all words."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def embedding_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k.best_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules, learned from labels outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    return rules.apply_rules(documents, rules.fit_rules(documents, table(spark, folder, "labels")))

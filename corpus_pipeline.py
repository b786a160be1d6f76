"""Prepare a document corpus for training: filter, de-duplicate, mask, mix and encode.

STAGES lists the steps in order.  Each takes the session, the documents that the
step before left, and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.llm import mixing, near_copies, pieces, private_data, quality
from pushyield.llm.queries import table, vocabulary
from pushyield.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    # the documents may have columns named like the results
    packed = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    good = quality.score_quality(packed, model, keep=packed.columns).where("predicted = 1")
    return good.select("text", "row.*").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near copies, by five-word shingles at a similarity of 0.8.

    It is the one with the smallest id.  Rows are told apart by a number of
    their own, so rows that share an id, or have none, are judged by their texts.
    """
    numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    classes = near_copies.near_copies(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), words=5, percent=80)
    ids = numbered.select("number", F.col("row.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "number")
    kept = classes.join(ids, F.col("doc_id") == F.col("number")).groupBy("component_id").agg(F.min(order)["number"].alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring n_chars up to date."""
    masked = private_data.mask_private_data(docs, private_data.fit_span_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Rows that share an id, or have none, are taken equally often.
    """
    taken = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its piece ids."""
    model = pieces.load_pieces(vocabulary("piece_bpe_32k.model"))
    return pieces.encode_pieces(docs, model, keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("private_data", mask_private),
    ("mix", mix_to_targets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each leaves before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

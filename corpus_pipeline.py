"""From raw documents to packed training sequences.

Four stages, each on all that the one before kept: quality rules, language identification,
near-duplicate removal and packing. The first three return documents with their columns as they
were; the last one returns the pieces of documents with their places in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import languages, minhash, packing, quality
from cellcast.llm.components import settled
from cellcast.operators.sizing import join_small
from cellcast.session import fresh_subdir
from cellcast.sources.tables import read_table

# A document stays if at least this share of its words is in one language.
MIN_LANGUAGE_SHARE = 0.5

ROW_ID = "_row_id"

# Texts reach Python workers in batches of at most so many bytes and rows, which bounds what a worker holds.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 1_000

# Words that a packing worker remembers, in bytes; less than usual, since earlier stages fill the memory too.
KNOWN_BYTES = 48 << 20


def use_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, or without one that most words are in. Where no document
    is labelled, there is no language to learn, and only those without a letter go."""
    use_small_batches(spark)
    model = languages.fit(docs)
    if not model.names:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    found = docs.select(row, languages.label(docs["text"], model).alias("found"))
    return found.where((F.col("found.lang") != languages.UNKNOWN)
                       & (F.col("found.score") >= MIN_LANGUAGE_SHARE)).select("row.*")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Adds an id that stands for one text only: ``doc_id``, or new numbers if some of those repeat.
    Of rows that repeat an id and its text, one stays. Rows without an id have none here either."""
    repeated = settled(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    n = repeated.count()
    if not n:
        return docs.withColumn(ROW_ID, F.col("doc_id"))
    again = join_small(docs, repeated, "doc_id", "left_semi", n).dropDuplicates(["doc_id", "text"])
    rows = join_small(docs, repeated, "doc_id", "left_anti", n).unionByName(again)
    return settled(rows.withColumn(ROW_ID, F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each id and text, and of those one of each group of near-duplicates."""
    use_small_batches(spark)
    numbered = with_row_ids(docs)
    found = settled(minhash.near_documents(numbered.select(F.col(ROW_ID).alias("doc_id"), "text")))
    copies = found.where("not kept").select(F.col("doc_id").alias(ROW_ID))
    return join_small(numbered, copies, ROW_ID, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences."""
    use_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE),
                                  known_bytes=KNOWN_BYTES)


STAGES = [("quality rules", keep_good), ("language", keep_readable), ("near-duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the table ``documents``; each stage's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_subdir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Ready-made runs of the operators over a folder of tables (`<name>.parquet`), with digests for checking results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.llm.bpe import encoding_digests
from patchlens.llm.langid import identify, learn_profiles
from patchlens.llm.neardup import near_duplicates
from patchlens.llm.packing import pack
from patchlens.llm.quality import learn_quality, score_quality
from patchlens.llm.repeats import repeat_digests
from patchlens.llm.scoring import score_texts
from patchlens.llm.sharding import shard
from patchlens.llm.topk import scaled_floor, top_products
from patchlens.sources.tables import read_table


def _fold(of: int) -> Column:
    """A fixed split of the documents into folds 0 to `of` - 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens; one row per piece, with the CRC-32 of its ids."""
    packed = pack(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their word pairs, and keep one of each group."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("same"))
    return shard(rows, "same", "size", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest integer inner product for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled_floor("embedding").alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text; one fold in four is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    profiles = learn_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), profiles).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality from its text; one fold in three is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    model = learn_quality(docs, read_table(spark, folder, "labels").where(_fold(3) != 1))
    return (score_quality(docs, model).select("doc_id", "held_out", "score")
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the 50-byte strings that an earlier document has, and describe what is left."""
    return repeat_digests(read_table(spark, folder, "documents"), 50)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and decode it again; digests of both."""
    return encoding_digests(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models learned from nine folds in ten."""
    scored = score_texts(read_table(spark, folder, "documents"), _fold(10) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

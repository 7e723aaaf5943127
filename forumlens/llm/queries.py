"""The operators applied to the stored tables: one function per result.

Each takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import (
    alignment,
    conversations,
    decontamination,
    embedding_links,
    language,
    language_model,
    licenses,
    packing,
    pii,
    quality,
    secrets,
    sharding,
    simhash,
)
from forumlens.llm.byte_tokens import Vocabulary
from forumlens.llm.staging import documents, in_fold

TOKENIZER = "byte_bpe_50k"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The tokenizer's ranks and added tokens; the folder defaults to TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(f"{path}.tiktoken", encoding="utf-8") as ranks, \
            open(f"{path}.json", encoding="utf-8") as whole:
        added = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
        return Vocabulary(ranks.read(), added)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir)).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in 1024-token sequences."""
    return packing.pack_documents(documents(spark, tables_dir), read_vocabulary(), keep_ids=False)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they spoil."""
    found = decontamination.contamination(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, places and a digest of the
    finds that are written without disguise."""
    spans = documents(spark, tables_dir).select(
        "doc_id", pii.personal_data(F.col("text")).alias("found"))

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter("found", lambda s: ~s["disguised"])
    counts = [count(kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return spans.select("doc_id", *counts,
                        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, places and a digest of the finds of
    known forms."""
    docs = documents(spark, tables_dir)
    known = [kind for kind in secrets.PATTERNS if kind != "random"]
    order = F.array_position(F.array(*map(F.lit, secrets.PATTERNS)), F.col("kind"))
    found = (secrets.find_secrets(docs).groupBy("doc_id", "key").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in known),
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")))
        .alias("found")))

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    spans = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    plain = F.filter(spans, lambda s: s["kind"] != "random")
    return (docs.select("doc_id", F.xxhash64("text").alias("key"))
            .join(found, ["doc_id", "key"], "left")
            .select("doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}")
                                for kind in known),
                    F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                    listed(spans).alias("spans")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document that has any."""
    return licenses.find_licenses(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents teach nothing, so
    that the accuracy can be measured on them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    model = language.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", "text")
            .withColumn("found", language.language_of(docs, model))
            .select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.rejected"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it represents its group."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return embedding_links.link_embeddings(vectors).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels are held out."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = quality.learn_quality(docs, labels.where(~held_out))
    return (docs.withColumn("score", quality.quality_of(docs, model))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of near-equal size."""
    return sharding.assign_shards(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _turn_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the lines of each conversation, whose rows come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, line in zip(batch["key"], batch["line"]):
            if digest is None or key != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "repaired_sha256"])


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of every
    conversation in ``turns``."""
    repair = conversations.repair_conversations(turns)
    lines = repair.turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"),
                                "position", F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("key").sortWithinPartitions("key", "position")
               .select("key", "line").mapInPandas(_turn_digests, "key string, repaired_sha256 string"))
    return (repair.findings
            .withColumn("key", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
            .join(digests, "key", "left").drop("key")
            .withColumn("repaired_sha256",
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens correspond between two tokenizers."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as model:
        found = alignment.align_tokenizers(
            documents(spark, tables_dir), read_vocabulary()._replace(added={}), model.read())
    # A token of each side ends at every shared end, so links and groups pair off.
    return found.documents.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
        "count_sum", "groups_sha256")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them teach the model nothing."""
    docs, held_out = documents(spark, tables_dir), in_fold("doc_id", 5, 1)
    model = language_model.learn_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words.totals["count"]).cast("long").alias("train_tokens"), "base_score", "score")

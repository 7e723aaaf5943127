"""From stored documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables folder) and returns the documents it
keeps, with all their columns; the last returns packed pieces.  ``run`` writes
each result to the shared checkpoint folder before the next stage reads it, so
a lost executor never costs more than the stage at work.

Rows without a ``doc_id`` can't be named in a decision about documents and pass
through the two filters by id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm import decontamination, language, packing, pii, simhash
from forumlens.llm.queries import read_vocabulary
from forumlens.llm.staging import stage_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts whose language can't be told: null, without letters, or
    explained equally well by two languages."""
    model = language.learn_languages(docs.select("doc_id", "text", "lang"))
    return docs.where(~language.language_of(docs, model)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the lowest id of each group of near duplicates.

    Where an id repeats, the row whose text sorts first stands for it, a null text
    last of all, and the others are dropped before groups are formed."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    if not ids.where("count > 1").isEmpty():
        first = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
        docs = stage_table(docs.withColumn("_copy", F.row_number().over(first))
                           .where("_copy = 1 or doc_id is null").drop("_copy"), "one-row-an-id")
    groups = stage_table(simhash.near_duplicates(docs.select("doc_id", "text")), "groups")
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text.  A text
    without words can't be, so null and empty texts stay."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.contamination(docs.select("doc_id", "text"), benchmark)
    # Stored by itself, the short list has a known size and needn't move the texts.
    leaked = stage_table(found.where("contaminated").select("doc_id"), "contaminated")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    out = docs.withColumn("text", pii.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024.  A null or empty
    text is its end token."""
    return packing.pack_documents(docs.select("doc_id", "text"), read_vocabulary())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)

"""Prepare a training corpus: from raw documents to token ids.

Toxic documents go, one document of each group of near duplicates stays, live-looking
credentials are blanked, documents of scarce languages are repeated until the language
shares meet their targets, and the texts are encoded. Each stage works on all that the one
before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import mixing, near_duplicates, secrets, toxicity
from hoopline.llm.byte_bpe import ByteBpe
from hoopline.session import checkpoint_dir

LANGUAGES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score under 0.5; null and empty texts stay."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.toxicity(spark, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that share an id are one document and stay or go together. Rows without an id stay.
    """
    spare = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials that a single owner or two hold blanked out."""
    return secrets.redact_live(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those in scarce languages repeated to reach the shares in ``LANGUAGES``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    labelled = mixing.labelled_domains(docs, labels).checkpoint()
    return mixing.mix_documents(docs, labelled, LANGUAGES, tokens=mixing.token_lengths(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = ByteBpe(spark, ranks, keep_learned=False)  # the stages before leave many workers waiting
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", "lang", "source", text.alias("text"), bpe.round_trip("text").alias("t"))
            .select("doc_id", "lang", "source", F.col("t.ids").alias("token_ids"), F.size("t.ids").alias("n_tokens"),
                    (F.col("t.text") == F.col("text")).alias("round_trip")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixture", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``.

    Each stage's result is written below the shared checkpoint folder and read again, so a
    lost executor costs one stage at most.
    """
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs

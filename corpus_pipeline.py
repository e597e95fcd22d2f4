"""From raw documents to training data, in stages.

Bad documents go, one of each group of near copies stays, secrets are masked,
sources are mixed to their weights, and texts become SentencePiece ids. Every
stage is a function of (spark, docs, folder of the tables); its result is
written as a table, which the next one reads.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cityscope.llm import mixing, ngram_join, pieces, quality, secrets
from cityscope.llm.tables import read_table
from cityscope.session import shared_folder

# Near copies in training data share 80 % of their runs of five words.
COPY_WORDS = 5
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return ngram_join.one_of_each(docs, COPY_WORDS, COPY_PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return secrets.mask_secrets(docs, secrets.train(secrets.starter_findings(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.encode_texts(docs, pieces.read_vocabulary(model))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``. The tables in between stay
    in a new folder under the shared one."""
    folder = f"{shared_folder(spark)}/cityscope/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

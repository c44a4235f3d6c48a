"""From raw documents to training data in five stages.

Each stage takes the documents that the one before it kept. The last writes
token shards and returns their index.

Store what a stage returns before the next one begins: every stage first deletes
the work tables of the stage before it, so that storage holds those of one.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm.compression_classifier import drop_low_quality
from cohortcast.llm.decontamination import drop_contaminated
from cohortcast.llm.mixing import mixed_documents
from cohortcast.llm.near_duplicates import drop_near_duplicates
from cohortcast.llm.queries import table
from cohortcast.llm.stages import stored
from cohortcast.llm.training_order import write_training_order
from cohortcast.session import delete_tables, recorded_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class _Left(threading.local):
    """Work tables of the last stage that this thread began."""

    def __init__(self):
        self.tables: list[str] = []


_LEFT = _Left()


def _stage(work: Stage) -> Stage:
    @wraps(work)
    def begin(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        delete_tables(spark, _LEFT.tables)
        with recorded_tables(_LEFT.tables):
            return work(spark, docs, folder)

    return begin


@_stage
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    return drop_low_quality(docs, table(spark, folder, "labels"))


@_stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@_stage
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


@_stage
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until sources have their target shares."""
    return mixed_documents(docs)


@_stage
def write_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards in training order and return their index."""
    return write_training_order(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("training order", write_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, before = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        output: list[str] = []
        with recorded_tables(output):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        delete_tables(spark, before)
        before = output
    delete_tables(spark, _LEFT.tables)
    return docs

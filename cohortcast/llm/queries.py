"""Jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm.compression_classifier import quality_report
from cohortcast.llm.decontamination import contamination_report
from cohortcast.llm.divergence import source_divergence
from cohortcast.llm.license_scan import license_report
from cohortcast.llm.mixing import mix_report
from cohortcast.llm.near_duplicates import near_duplicate_classes
from cohortcast.llm.quality_rules import quality_verdicts
from cohortcast.llm.repeated_passages import repeat_removal_report
from cohortcast.llm.secret_scan import secret_report
from cohortcast.llm.training_order import write_training_order
from cohortcast.llm.url_filter import judge_urls, page_links, url_rules
from cohortcast.llm.warc import archive_report

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in shuffled order; return the index."""
    return write_training_order(table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and rule verdicts of every document."""
    return quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix takes from every document."""
    return mix_report(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives."""
    return archive_report(table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur again."""
    return repeat_removal_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL and its aliases."""
    pages = table(spark, folder, "pages")
    return judge_urls(pages, url_rules(spark, URL_RULES), page_links(pages))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_report(table(spark, folder, "documents"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of each source differs from others of its language."""
    return source_divergence(table(spark, folder, "documents"))

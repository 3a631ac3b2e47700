"""Queries over the crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallystar.llm import warc
from tallystar.llm.html_extraction import ContentExtractor
from tallystar.llm.queries import read_table
from tallystar.storage.scratch import create_scratch_folder


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    articles = pages.select(
        "page_id",
        "url",
        ContentExtractor.for_common_layouts().main_text("html").alias("text"),
    )
    return articles.withColumn("n_chars", length("text").cast("long"))

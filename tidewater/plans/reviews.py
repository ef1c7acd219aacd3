"""Review extraction from stored product-review pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import DECIMAL_PATTERN
from tidewater.operators import extract
from tidewater.sources.tables import read_table

REVIEW_COLUMNS = ["page_id", "review_no", "customer_name", "rating", "comment_tag", "comment"]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_pages",
                      ["page_id", "url", "fetched_at", "http_status", "html"])


def review_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review of every stored page: name, star rating, title, body."""
    return extract.extract_reviews(_pages(spark, tables_dir)).select(*REVIEW_COLUMNS)


def write_review_extraction(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the reviews table; fails if the folder exists."""
    review_extraction_job(spark, tables_dir).write.mode("errorifexists").parquet(output)


def html_record_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic extraction: every list item of every page and the text of its first link."""
    return extract.extract_records(_pages(spark, tables_dir), ("li", None, False),
                                   {"link": ("a", None, False)})


def review_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page address and review: fetches that hold it, first and last seen, still listed."""
    return extract.change_history(_pages(spark, tables_dir))


def review_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: latest pages, their reviews, rated reviews and mean star rating."""
    latest = extract.latest_good_pages(_pages(spark, tables_dir))
    product = F.regexp_extract("url", "/product-reviews/([^/?]*)", 1)
    latest = latest.withColumn("product_code", product)
    reviews = extract.extract_reviews(latest, keep=["product_code"])
    stars = F.when(F.col("rating").rlike(DECIMAL_PATTERN), F.col("rating").cast("double"))
    per_product = reviews.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(stars).alias("rated"),
        F.avg(stars).alias("mean_rating"))
    pages = latest.groupBy("product_code").agg(F.count(F.lit(1)).alias("pages"))
    return (pages.join(per_product, "product_code", "left")
            .select("product_code", "pages",
                    F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.coalesce("rated", F.lit(0)).alias("rated"), "mean_rating"))

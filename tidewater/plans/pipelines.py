"""End-to-end pipelines: every product of a job, by name, as lazy DataFrames.

Each pipeline composes the named jobs in analysis order: profiling before
cleaning, cleaning before models, models before outlier trims. Nothing is
computed until a product is written or collected;
products that feed two consumers (the model split) are written to the
checkpoint folder once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import ml
from tidewater.plans import clinical, flights, models, posts


def post_reshape_pipeline(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Subsets, photo/video merge, likes ranking, transpose and indicator table."""
    return {
        "subsets": posts.post_type_subsets(spark, tables_dir),
        "photo_video_merge": posts.photo_video_merge(spark, tables_dir),
        "sorted_by_likes": posts.posts_sorted_by_likes(spark, tables_dir),
        "transposed": posts.posts_transposed(spark, tables_dir),
        "indicators": posts.post_reshape_job(spark, tables_dir),
    }


def heart_pipeline(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Profile, clean, correlate, fit both models on one split, box plots and trim.

    The trim follows both model fits and never feeds them.
    """
    split = models.heart_split(spark, tables_dir)
    return {
        "profile_before": clinical.missing_value_profile(spark, tables_dir),
        "cleaned": clinical.heart_cleaning_job(spark, tables_dir),
        "correlation": clinical.heart_correlation_matrix(spark, tables_dir),
        "split": split.select("record_id", "is_test"),
        "logistic": ml.logistic_regression(split, models.HEART_FEATURES, models.HEART_LABEL),
        "knn": ml.knn_classify(split, models.HEART_FEATURES, models.HEART_LABEL, "record_id"),
        "column_profile": clinical.heart_column_profile(spark, tables_dir),
        "box_stats": clinical.heart_box_stats(spark, tables_dir),
        "trimmed": clinical.heart_trimmed_records(spark, tables_dir),
    }


def distribution_pipeline(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Chart statistics of the raw heart table."""
    return {
        "histograms": clinical.heart_histograms(spark, tables_dir),
        "age_oldpeak_grid": clinical.age_oldpeak_histogram_2d(spark, tables_dir),
        "age_by_num": clinical.age_histogram_by_num(spark, tables_dir),
        "scatter": clinical.scatter_series(spark, tables_dir),
        "group_means": clinical.cp_group_means(spark, tables_dir),
    }


def hepatitis_pipeline(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Profile, clean and cast, correlate, histograms, box plot, naive Bayes, trim."""
    return {
        "column_types": clinical.hepatitis_column_profile(spark, tables_dir),
        "cleaned": clinical.hepatitis_cleaning_job(spark, tables_dir),
        "correlation": clinical.hepatitis_correlation_matrix(spark, tables_dir),
        "histograms": clinical.hepatitis_histograms(spark, tables_dir),
        "albumin_box": clinical.albumin_box_stats(spark, tables_dir),
        "naive_bayes": models.hepatitis_naive_bayes(spark, tables_dir),
        "scores": models.hepatitis_model_job(spark, tables_dir),
        "low_albumin": clinical.low_albumin_rows(spark, tables_dir),
        "trimmed": clinical.hepatitis_outlier_trim_job(spark, tables_dir),
    }


def flight_pipeline(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Schema replay, refused puts, latest cells, wide table and delay total."""
    return {
        "catalog": flights.cell_table_catalog(spark, tables_dir),
        "rejections": flights.flight_put_rejections(spark, tables_dir),
        "scan": flights.cell_scan_latest(spark, tables_dir),
        "wide": flights.flight_wide_table(spark, tables_dir),
        "total": flights.flight_cells_job(spark, tables_dir),
    }

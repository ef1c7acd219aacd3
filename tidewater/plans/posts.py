"""Social-media post reshaping: subsets, merge, ranking, transpose, indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clean, order, reshape
from tidewater.sources.tables import read_table

POST_COLUMNS = ["post_id", "page_id", "page_likes", "post_type", "category", "post_month",
                "post_weekday", "post_hour", "paid", "reach", "impressions", "engaged_users",
                "comments", "likes", "shares", "interactions"]
# The four post types, in the column order of the indicator table.
POST_TYPES = ["Link", "Photo", "Status", "Video"]
FALSE_TEXT = "false"


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_posts", POST_COLUMNS)


def post_type_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose type is exactly one of the four, tagged with ``subset``.

    One filter and one projection instead of four scans and a union.
    """
    posts = _posts(spark, tables_dir)
    return (posts.where(F.col("post_type").isin(POST_TYPES))
            .withColumn("subset", F.col("post_type")))


def photo_video_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer merge of the Photo and Video subsets on all 16 columns.

    ``post_type`` is one of the merge keys and the two subsets hold
    different values of it, so no row of one side can match a row of the
    other: the merge is exactly the bag union of the subsets, every row as
    often as it occurs. The union needs no shuffle and cannot be slowed by a
    large group of copies, which a full outer join would send to one task.
    ``reshape.outer_merge`` is the general form for inputs that can match.
    """
    posts = _posts(spark, tables_dir)
    photos = clean.subset_by_value(posts, "post_type", "Photo")
    videos = clean.subset_by_value(posts, "post_type", "Video")
    return reshape.union_subsets(photos, videos)


def posts_sorted_by_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its position, most liked first, missing likes last.

    Ties are broken by ``post_id``; rows equal in ``post_id`` are copies,
    so the numbered rows are the same whichever copy comes first.
    """
    posts = _posts(spark, tables_dir)
    return order.number_rows(posts, [F.col("likes").desc_nulls_last(),
                                     F.col("post_id").asc_nulls_last()])


def posts_transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(post_id, column_name, value)`` for all 16 columns of every row."""
    return reshape.transpose(_posts(spark, tables_dir), "post_id", POST_COLUMNS)


def page_format_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's photo and video posts and their mean interactions, side by side.

    Copies of a post count once. A page with posts of one kind only keeps its
    row, with NULLs for the other kind.
    """
    posts = _posts(spark, tables_dir).select("post_id", "page_id", "post_type", "interactions") \
        .distinct()

    def summary(kind: str) -> DataFrame:
        name = kind.lower()
        return clean.subset_by_value(posts, "post_type", kind).groupBy("page_id").agg(
            F.count(F.lit(1)).alias(f"{name}_posts"), F.avg("interactions").alias(f"{name}_mean"))

    ratio = F.try_divide("video_mean", "photo_mean").alias("video_ratio")
    return reshape.outer_merge(summary("Photo"), summary("Video"), ["page_id"]).select("*", ratio)


def post_likes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact post type: posts, posts with likes, mean likes, mean interactions.

    Copies (rows equal in ``post_id``) count once. Copies are whole-row
    equal, so a plain ``distinct`` removes them with all columns as hash
    keys, which keeps the aggregation hash-based.
    """
    posts = _posts(spark, tables_dir).select("post_id", "post_type", "likes", "interactions")
    unique = posts.distinct()
    return unique.groupBy("post_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("likes").alias("posts_with_likes"),
        F.avg("likes").alias("mean_likes"),
        F.avg("interactions").alias("mean_interactions"))


def post_type_indicators(posts: DataFrame) -> DataFrame:
    """Four rows per post: ``(post_id, variable, value)``, value the type or ``'false'``.

    Pivot on the known types, fill the gaps with ``'false'``, melt: all
    narrow steps, so no shuffle.
    """
    wide = reshape.pivot_category(posts.select("post_id", "post_type"), "post_type", POST_TYPES)
    filled = clean.fill_missing(wide, FALSE_TEXT, POST_TYPES)
    return reshape.melt(filled, POST_TYPES, ["post_id"])


def post_reshape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end product of the reshaping job: the long indicator table."""
    return post_type_indicators(_posts(spark, tables_dir))


def write_post_reshape(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write every intermediate product of the reshaping job under ``output``."""
    subsets = post_type_subsets(spark, tables_dir)
    subsets.write.mode("errorifexists").partitionBy("subset").parquet(f"{output}/subsets")
    photo_video_merge(spark, tables_dir).write.mode("errorifexists").parquet(f"{output}/merge")
    (posts_sorted_by_likes(spark, tables_dir).orderBy("position")
     .write.mode("errorifexists").parquet(f"{output}/sorted_by_likes"))
    posts_transposed(spark, tables_dir).write.mode("errorifexists").parquet(
        f"{output}/transposed")
    post_reshape_job(spark, tables_dir).write.mode("errorifexists").parquet(
        f"{output}/indicators")


# ------------------------------------------------------------ reference SQL

_COLS = ", ".join(POST_COLUMNS)

POST_TYPE_SUBSETS_SQL = f"""
SELECT {_COLS}, post_type AS subset FROM page_posts
WHERE post_type IN ('Photo', 'Status', 'Link', 'Video')
"""

PHOTO_VIDEO_MERGE_SQL = f"""
WITH l AS (SELECT *, true AS m FROM page_posts WHERE post_type = 'Photo'),
r AS (SELECT * FROM page_posts WHERE post_type = 'Video')
SELECT {", ".join(f"CASE WHEN l.m THEN l.{c} ELSE r.{c} END AS {c}" for c in POST_COLUMNS)}
FROM l FULL OUTER JOIN r ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}"
                                          for c in POST_COLUMNS)}
"""

POSTS_SORTED_BY_LIKES_SQL = f"""
SELECT {_COLS}, CAST(row_number() OVER (ORDER BY likes DESC NULLS LAST, post_id ASC NULLS LAST)
                     AS BIGINT) AS position
FROM page_posts
"""

POSTS_TRANSPOSED_SQL = " UNION ALL ".join(
    f"SELECT post_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM page_posts"
    for c in POST_COLUMNS)

PAGE_FORMAT_COMPARISON_SQL = """
WITH p AS (SELECT DISTINCT post_id, page_id, post_type, interactions FROM page_posts),
s AS (
  SELECT page_id,
         CAST(nullif(count(*) FILTER (WHERE post_type = 'Photo'), 0) AS BIGINT) AS photo_posts,
         avg(interactions) FILTER (WHERE post_type = 'Photo') AS photo_mean,
         CAST(nullif(count(*) FILTER (WHERE post_type = 'Video'), 0) AS BIGINT) AS video_posts,
         avg(interactions) FILTER (WHERE post_type = 'Video') AS video_mean
  FROM p WHERE post_type IN ('Photo', 'Video') GROUP BY page_id
)
SELECT *, CASE WHEN photo_mean <> 0 THEN video_mean / photo_mean END AS video_ratio FROM s
"""

POST_LIKES_BY_TYPE_SQL = """
WITH u AS (SELECT DISTINCT ON (post_id) post_id, post_type, likes, interactions FROM page_posts)
SELECT post_type, CAST(count(*) AS BIGINT) AS posts, CAST(count(likes) AS BIGINT) AS posts_with_likes,
       avg(likes) AS mean_likes, avg(interactions) AS mean_interactions
FROM u GROUP BY post_type
"""

POST_RESHAPE_SQL = " UNION ALL ".join(
    f"SELECT post_id, '{t}' AS variable, CASE WHEN post_type = '{t}' THEN '{t}' ELSE 'false' END"
    f" AS value FROM page_posts" for t in POST_TYPES)

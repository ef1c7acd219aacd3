"""Clinical exam tables: cleaning, profiles, correlations and chart statistics.

The heart table keeps ``ca`` and ``thal`` as text until the end of cleaning,
so the text ``'-1.0'`` in ``ca`` survives the negative-value step; only the
final cast turns it into a number. Outlier trims never feed the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clean, order, stats
from tidewater.sources.delimited import read_headerless
from tidewater.sources.tables import read_table

HEART_NUMERIC = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach",
                 "exang", "oldpeak", "slope"]
HEART_COLUMNS = ["record_id", *HEART_NUMERIC, "ca", "thal", "num"]
HEART_TEXT = ["ca", "thal"]

HEPATITIS_DATA = ["class", "age", "sex", "steroid", "antivirals", "fatigue", "malaise",
                  "anorexia", "liver_big", "liver_firm", "spleen_palpable", "spiders",
                  "ascites", "varices", "bilirubin", "alk_phosphate", "sgot", "albumin",
                  "protime", "histology"]
HEPATITIS_FEATURES = ["age", "malaise", "spiders", "ascites", "varices", "bilirubin",
                      "albumin", "protime", "histology"]

ALBUMIN_CUT = 2.6
LOW_ALBUMIN = 3.0
MAX_VESSELS = 2


def heart_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw heart exam records, one per row, as stored."""
    return read_table(spark, tables_dir, "heart_records", HEART_COLUMNS)


def hepatitis_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw hepatitis records with the 20 data columns, as stored."""
    return read_table(spark, tables_dir, "hepatitis_records", ["record_id", *HEPATITIS_DATA])


# ---------------------------------------------------------------- cleaning

def clean_heart(raw: DataFrame) -> DataFrame:
    """``?`` to missing, drop incomplete rows, negatives to missing, drop again, cast.

    Only numeric-typed columns lose negatives, so text such as ``'-1.0'`` in
    ``ca`` survives; ``ca`` becomes an integer and ``thal`` a double from
    their decimal text at the end. Cleaning the output again changes
    nothing, except that a negative ``ca``, now a number, is dropped.
    """
    df = clean.sentinel_to_null(raw, "?", HEART_TEXT)
    df = clean.drop_incomplete(df)
    df = clean.null_negatives(df)
    df = clean.drop_incomplete(df)
    return clean.cast_columns(df, {"ca": "bigint", "thal": "double"}, strict=False)


def clean_hepatitis(raw: DataFrame) -> DataFrame:
    """``?`` to missing, drop rows missing any data column, all data columns to double."""
    df = clean.sentinel_to_null(raw, "?")
    df = clean.drop_incomplete(df, HEPATITIS_DATA)
    return clean.cast_columns(df, {c: "double" for c in HEPATITIS_DATA}, strict=False)


def heart_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned heart exam records."""
    return clean_heart(heart_raw(spark, tables_dir))


def hepatitis_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned hepatitis records, every data column a double."""
    return clean_hepatitis(hepatitis_raw(spark, tables_dir))


def import_heart_files(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned records from headerless exam files: 14 columns, named by position.

    ``ca`` and ``thal`` are read as text, so that their ``?`` can be counted
    before cleaning. Equal records each keep their row.
    """
    return clean_heart(read_heart_files(spark, path))


def read_heart_files(spark: SparkSession, path: str) -> DataFrame:
    """The exam files' records as they stand, with named columns."""
    kinds = ["double"] * len(HEART_NUMERIC) + ["string"] * len(HEART_TEXT) + ["bigint"]
    schema = ", ".join(f"_c{i} {kind}" for i, kind in enumerate(kinds))
    return clean.rename_positional(read_headerless(spark, path, schema=schema), HEART_COLUMNS[1:])


def write_heart_import(spark: SparkSession, path: str, output: str) -> list:
    """Import exam files into a cleaned table; returns missing and ``?`` counts per column."""
    profile = clean.missing_profile(read_heart_files(spark, path), "heart_files").collect()
    import_heart_files(spark, path).write.mode("errorifexists").parquet(output)
    return profile


def write_heart_cleaning(spark: SparkSession, tables_dir: str, output: str) -> dict:
    """Profile before cleaning, write the cleaned table, report ``?`` left after.

    Returns the before profile and after sentinel counts as small tables
    collected to the driver (one row per column).
    """
    raw = heart_raw(spark, tables_dir)
    before = clean.missing_profile(raw, "heart_records").collect()
    cleaned = clean_heart(raw)
    cleaned.write.mode("errorifexists").parquet(output)
    after_text = spark.read.parquet(output).select(
        *[F.col(c).cast("string").alias(c) for c in HEART_TEXT])
    after = clean.missing_profile(after_text, "heart_records").collect()
    return {"before": before, "after": after}


def write_hepatitis_cleaning(spark: SparkSession, tables_dir: str, output: str) -> dict:
    """Report stored types, missing and ``?`` counts, then write the cleaned table."""
    raw = hepatitis_raw(spark, tables_dir)
    profile = clean.missing_profile(raw, "hepatitis_records").collect()
    types = clean.column_profile(raw).collect()
    clean_hepatitis(raw).write.mode("errorifexists").parquet(output)
    return {"profile": profile, "types": types}


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL/NaN and ``?`` counts per column of both clinical tables before cleaning."""
    heart = read_table(spark, tables_dir, "heart_records")
    hep = read_table(spark, tables_dir, "hepatitis_records")
    return (clean.missing_profile(heart, "heart_records")
            .unionByName(clean.missing_profile(hep, "hepatitis_records")))


def hepatitis_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, stored type, non-null count and rows of the raw hepatitis table.

    The stored types show which columns still hold text (and ``?``) before
    cleaning turns every data column into a double.
    """
    return clean.column_profile(hepatitis_raw(spark, tables_dir))


def heart_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type, non-null count and rows of the cleaned heart table."""
    return clean.column_profile(heart_cleaning_job(spark, tables_dir))


# ------------------------------------------------------------------ trims

def heart_trimmed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned heart records with at most two coloured vessels."""
    return clean.filter_threshold(heart_cleaning_job(spark, tables_dir), "ca", "<=",
                                  MAX_VESSELS)


def _albumin_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.null_below(hepatitis_cleaning_job(spark, tables_dir), "albumin", ALBUMIN_CUT)
    return clean.drop_incomplete(df, ["albumin"])


def low_albumin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records left after the albumin trim whose albumin is still below 3."""
    return clean.filter_threshold(_albumin_trimmed(spark, tables_dir), "albumin", "<",
                                  LOW_ALBUMIN)


def hepatitis_outlier_trim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with albumin of at least 2.6, numbered in ascending protime order."""
    df = _albumin_trimmed(spark, tables_dir)
    numbered = order.number_rows(df, [F.col("protime").asc_nulls_last(), F.col("record_id")])
    return numbered.select("record_id", "position", *HEPATITIS_DATA)


def write_hepatitis_outlier_trim(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the low-albumin rows and the trimmed table in protime order."""
    low_albumin_rows(spark, tables_dir).write.mode("errorifexists").parquet(
        f"{output}/low_albumin_rows")
    (hepatitis_outlier_trim_job(spark, tables_dir).orderBy("position")
     .write.mode("errorifexists").parquet(f"{output}/trimmed"))


# ------------------------------------------------------------ correlations

def heart_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of cleaned heart columns (the heat map's data)."""
    cols = HEART_NUMERIC + ["ca", "thal", "num"]
    return stats.correlation_matrix(heart_cleaning_job(spark, tables_dir), cols)


def hepatitis_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation among the outcome class and the nine model features."""
    cols = ["class"] + HEPATITIS_FEATURES
    return stats.correlation_matrix(hepatitis_cleaning_job(spark, tables_dir), cols)


# -------------------------------------------------------------- histograms

def heart_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of every numeric column of the raw heart table."""
    return stats.histogram(heart_raw(spark, tables_dir), HEART_NUMERIC + ["num"], bins=10)


def hepatitis_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of each of the nine model features after cleaning."""
    return stats.histogram(hepatitis_cleaning_job(spark, tables_dir), HEPATITIS_FEATURES,
                           bins=10)


def age_histogram_by_num(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ten-bin age histogram per diagnosis class, each with its own edges."""
    raw = heart_raw(spark, tables_dir).where(F.col("num").isNotNull())
    return stats.histogram(raw, ["age"], bins=10, by=["num"]).drop("column_name")


def age_oldpeak_histogram_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw records on a 10 x 10 grid of age against ST depression."""
    return stats.histogram_2d(heart_raw(spark, tables_dir), "age", "oldpeak", bins=10)


# --------------------------------------------------------------- box plots

def _heart_stage_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(stage, column_name, record_id, v)`` for ca and oldpeak, cleaned and trimmed.

    One scan feeds both stages: a trimmed row is emitted under both names.
    """
    cleaned = heart_cleaning_job(spark, tables_dir)
    staged = cleaned.select(
        "record_id", "ca", "oldpeak",
        F.explode(F.array(F.lit("cleaned"),
                          F.when(F.col("ca") <= MAX_VESSELS, F.lit("trimmed")))).alias("stage"))
    return stats.long_values(staged.where(F.col("stage").isNotNull()), ["ca", "oldpeak"],
                             ["stage", "record_id"])


def heart_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of ca and oldpeak, before and after the ca trim."""
    vals = _heart_stage_values(spark, tables_dir)
    return stats.box_stats(vals, ["stage", "column_name"])


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same box statistics from mergeable quantile sketches, for large inputs."""
    vals = _heart_stage_values(spark, tables_dir)
    return stats.box_stats(vals, ["stage", "column_name"], approx=True)


def heart_box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records beyond the whiskers of ca or oldpeak, per stage."""
    vals = _heart_stage_values(spark, tables_dir)
    box = stats.box_stats(vals, ["stage", "column_name"])
    return (stats.box_outliers(vals, box, ["stage", "column_name"])
            .select("stage", "column_name", "record_id", F.col("v").alias("value")))


def albumin_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of albumin in the cleaned table, the view behind the 2.6 cut."""
    cleaned = hepatitis_cleaning_job(spark, tables_dir).withColumn("stage", F.lit("cleaned"))
    vals = stats.long_values(cleaned, ["albumin"], ["stage"])
    return stats.box_stats(vals, ["stage", "column_name"])


# ----------------------------------------------------- means and scatters

def cp_group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and normal 95% interval per chest-pain type of three measures."""
    raw = heart_raw(spark, tables_dir)
    age = stats.clean_double("age")
    lo = raw.select(F.min(age)).scalar()
    hi = raw.select(F.max(age)).scalar()
    measures = {"oldpeak": F.col("oldpeak"),
                "age_scaled": F.try_divide(age - lo, hi - lo),
                "age": F.col("age")}
    return stats.group_mean_ci(raw, "cp", measures)


def oldpeak_mean_bootstrap_ci(spark: SparkSession, tables_dir: str, replicates: int = 1000,
                              seed: int = 1) -> DataFrame:
    """Bootstrap 95% interval of mean oldpeak per chest-pain type."""
    return stats.bootstrap_mean_ci(heart_raw(spark, tables_dir), "cp", "oldpeak",
                                   replicates=replicates, seed=seed)


def scatter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of heart rate / 30 and age / 10 against oldpeak."""
    raw = heart_raw(spark, tables_dir)
    return stats.scatter_series(raw, "record_id", "oldpeak", {
        "thalach/30": stats.clean_double("thalach") / 30,
        "age/10": stats.clean_double("age") / 10})


def heart_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart summary of the raw heart table in one long table.

    Columns: ``summary``, ``series``, ``bin``, ``bin2``, ``lower``,
    ``upper``, ``lower2``, ``upper2``, ``value``. Histograms fill the first
    bin and edges; the 2-D grid fills both; scatter points put x in
    ``lower`` and y in ``value``; group means put the class in ``bin`` and
    the interval in ``lower`` and ``upper``.
    """
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    hist = heart_histograms(spark, tables_dir).select(
        F.lit("histogram").alias("summary"), F.col("column_name").alias("series"),
        "bin", null_i.alias("bin2"), "lower", "upper", null_d.alias("lower2"),
        null_d.alias("upper2"), F.col("count").cast("double").alias("value"))
    by_num = age_histogram_by_num(spark, tables_dir).select(
        F.lit("age_by_num").alias("summary"),
        F.concat(F.lit("num="), F.col("num").cast("string")).alias("series"),
        "bin", null_i, "lower", "upper", null_d, null_d, F.col("count").cast("double"))
    grid = age_oldpeak_histogram_2d(spark, tables_dir).select(
        F.lit("age_oldpeak_2d"), F.lit("age/oldpeak"), "x_bin", "y_bin", "x_lower", "x_upper",
        "y_lower", "y_upper", F.col("count").cast("double"))
    scatter = scatter_series(spark, tables_dir).select(
        F.lit("scatter"), "series", null_i, null_i, "x", null_d, null_d, null_d, "y")
    means = cp_group_means(spark, tables_dir).select(
        F.lit("group_mean"), "measure", F.col("cp").cast("int"), null_i, "ci_low", "ci_high",
        null_d, null_d, "mean")
    out = hist
    for part in (by_num, grid, scatter, means):
        out = out.union(part)
    return out


# ------------------------------------------------------------ reference SQL

HEART_CLEANED_SQL = """
WITH s AS (
  SELECT record_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak,
         slope, NULLIF(ca, '?') AS ca, NULLIF(thal, '?') AS thal, num
  FROM heart_records
)
SELECT record_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope,
       CAST(TRY_CAST(ca AS DOUBLE) AS BIGINT) AS ca, TRY_CAST(thal AS DOUBLE) AS thal, num
FROM s
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(age) AND NOT isnan(sex) AND NOT isnan(cp)
  AND NOT isnan(trestbps) AND NOT isnan(chol) AND NOT isnan(fbs) AND NOT isnan(restecg)
  AND NOT isnan(thalach) AND NOT isnan(exang) AND NOT isnan(oldpeak) AND NOT isnan(slope)
  AND record_id >= 0 AND age >= 0 AND sex >= 0 AND cp >= 0 AND trestbps >= 0 AND chol >= 0
  AND fbs >= 0 AND restecg >= 0 AND thalach >= 0 AND exang >= 0 AND oldpeak >= 0
  AND slope >= 0 AND num >= 0
"""

HEPATITIS_CLEANED_SQL = (
    "SELECT record_id, "
    + ", ".join(f"CAST(CAST({c} AS VARCHAR) AS DOUBLE) AS {c}" for c in HEPATITIS_DATA)
    + " FROM hepatitis_records WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '?'" for c in HEPATITIS_DATA))

HEART_TRIMMED_SQL = f"SELECT * FROM ({HEART_CLEANED_SQL}) WHERE ca <= 2"

LOW_ALBUMIN_SQL = f"""
SELECT * FROM ({HEPATITIS_CLEANED_SQL}) WHERE albumin >= 2.6 AND albumin < 3.0
"""


def _hist_sql(source: str, col: str, keys: str = "") -> str:
    """A ten-bin histogram of one column with optional group keys."""
    k = f"{keys}, " if keys else ""
    join_on = " AND ".join([f"g.{x.strip()} IS NOT DISTINCT FROM v.{x.strip()}"
                            for x in keys.split(",")]) if keys else "TRUE"
    return f"""
    (WITH v AS (SELECT {k}CAST({col} AS DOUBLE) AS v FROM {source}
                WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))),
     r0 AS (SELECT {k}min(v) AS lo0, max(v) AS hi0 FROM v {"GROUP BY " + keys if keys else ""}),
     r AS (SELECT {k}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                  CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
     g AS (SELECT r.*, b AS bin, lo + (b - 1) * (hi - lo) / 10 AS lower,
                  lo + b * (hi - lo) / 10 AS upper
           FROM r, range(1, 11) t(b)),
     c AS (SELECT g.*, (SELECT count(*) FROM v WHERE {join_on}
                        AND v.v >= g.lower AND (v.v < g.upper OR (g.bin = 10 AND v.v <= g.hi)))
                   AS cnt FROM g)
     SELECT {k}'{col}' AS column_name, CAST(bin AS INTEGER) AS bin, lower, upper,
            CAST(cnt AS BIGINT) AS count FROM c)"""


HEART_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT * FROM {_hist_sql('heart_records', c)}" for c in HEART_NUMERIC + ["num"])

HEPATITIS_HISTOGRAMS_SQL = f"WITH h AS ({HEPATITIS_CLEANED_SQL}) " + " UNION ALL ".join(
    f"SELECT * FROM {_hist_sql('h', c)}" for c in HEPATITIS_FEATURES)

AGE_HISTOGRAM_BY_NUM_SQL = (
    "WITH h AS (SELECT * FROM heart_records WHERE num IS NOT NULL) "
    f"SELECT num, bin, lower, upper, count FROM {_hist_sql('h', 'age', 'num')}")

HEPATITIS_TEXT = ["steroid", "fatigue", "malaise", "anorexia", "liver_big", "liver_firm",
                  "spleen_palpable", "spiders", "ascites", "varices", "bilirubin",
                  "alk_phosphate", "sgot", "albumin", "protime"]
HEART_FLOAT = HEART_NUMERIC


def _profile_sql(table: str, columns: list[str], text: list[str], floats: list[str]) -> str:
    parts = []
    for i, name in enumerate(columns):
        miss = f"{name} IS NULL" + (f" OR isnan({name})" if name in floats else "")
        sent = f"count_if({name} = '?')" if name in text else "0"
        parts.append(f"SELECT '{table}' AS table_name, CAST({i} AS INTEGER) AS position, "
                     f"'{name}' AS column_name, CAST(count_if({miss}) AS BIGINT) AS null_count, "
                     f"CAST({sent} AS BIGINT) AS sentinel_count, "
                     f"CAST(count(*) AS BIGINT) AS rows FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = (
    _profile_sql("heart_records", HEART_COLUMNS, HEART_TEXT, HEART_FLOAT) + " UNION ALL "
    + _profile_sql("hepatitis_records", ["record_id", *HEPATITIS_DATA], HEPATITIS_TEXT, []))

CP_GROUP_MEANS_SQL = """
WITH r AS (
  SELECT CASE WHEN isnan(cp) THEN NULL ELSE cp END AS cp,
         CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age
  FROM heart_records
), m AS (SELECT min(age) AS lo, max(age) AS hi FROM r),
l AS (
  SELECT 'oldpeak' AS measure, cp, oldpeak AS v FROM r
  UNION ALL SELECT 'age_scaled', cp, CASE WHEN hi > lo THEN (age - lo) / (hi - lo) END FROM r, m
  UNION ALL SELECT 'age', cp, age FROM r
), a AS (
  SELECT measure, cp, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd
  FROM l WHERE cp IS NOT NULL AND v IS NOT NULL GROUP BY measure, cp
)
SELECT measure, cp, CAST(n AS BIGINT) AS n, mean,
       CASE WHEN n > 1 THEN mean - 1.96 * sd / sqrt(n) END AS ci_low,
       CASE WHEN n > 1 THEN mean + 1.96 * sd / sqrt(n) END AS ci_high
FROM a
"""

SCATTER_SERIES_SQL = """
SELECT record_id, series, x, y FROM (
  SELECT record_id, 'thalach/30' AS series, oldpeak AS x, thalach / 30 AS y FROM heart_records
  UNION ALL
  SELECT record_id, 'age/10', oldpeak, age / 10 FROM heart_records
) WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
"""


def _box_sql(values: str) -> str:
    """Box statistics over ``values(stage, column_name, record_id, v)``."""
    return f"""
WITH v AS ({values}),
q AS (
  SELECT stage, column_name, count(*) AS n,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY stage, column_name
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.stage, f.column_name, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(v.v) FILTER (WHERE v.v >= f.lo) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS BIGINT) AS outliers
FROM f JOIN v USING (stage, column_name)
GROUP BY f.stage, f.column_name, f.n, f.q1, f.median, f.q3
"""


_HEART_STAGE_VALUES_SQL = f"""
WITH c AS ({HEART_CLEANED_SQL}),
s AS (SELECT 'cleaned' AS stage, * FROM c UNION ALL SELECT 'trimmed', * FROM c WHERE ca <= 2)
SELECT stage, 'ca' AS column_name, record_id, CAST(ca AS DOUBLE) AS v FROM s
UNION ALL SELECT stage, 'oldpeak', record_id, oldpeak FROM s
"""

HEART_BOX_STATS_SQL = _box_sql(_HEART_STAGE_VALUES_SQL)

ALBUMIN_BOX_STATS_SQL = _box_sql(
    f"SELECT 'cleaned' AS stage, 'albumin' AS column_name, record_id, albumin AS v "
    f"FROM ({HEPATITIS_CLEANED_SQL})")

HEART_BOX_OUTLIERS_SQL = f"""
WITH b AS ({HEART_BOX_STATS_SQL}), v AS ({_HEART_STAGE_VALUES_SQL})
SELECT v.stage, v.column_name, v.record_id, v.v AS value
FROM v JOIN b USING (stage, column_name)
WHERE v.v < b.whisker_low OR v.v > b.whisker_high
"""


def _corr_sql(source: str, cols: list[str]) -> str:
    pairs = []
    for a in cols:
        for b in cols:
            if a == b:
                expr = f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
                        f"covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})) END")
            pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                         f"CAST(({expr}) AS DOUBLE) AS corr FROM s")
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"WITH s AS (SELECT {casts} FROM ({source})) " + " UNION ALL ".join(pairs)


HEART_CORRELATION_SQL = _corr_sql(HEART_CLEANED_SQL, HEART_NUMERIC + ["ca", "thal", "num"])
HEPATITIS_CORRELATION_SQL = _corr_sql(HEPATITIS_CLEANED_SQL, ["class"] + HEPATITIS_FEATURES)

AGE_OLDPEAK_HISTOGRAM_2D_SQL = """
WITH p AS (SELECT age AS x, oldpeak AS y FROM heart_records
           WHERE age IS NOT NULL AND NOT isnan(age) AND oldpeak IS NOT NULL AND NOT isnan(oldpeak)),
r0 AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM p),
r AS (SELECT CASE WHEN xl = xh THEN xl - 0.5 ELSE xl END AS xlo,
             CASE WHEN xl = xh THEN xh + 0.5 ELSE xh END AS xhi,
             CASE WHEN yl = yh THEN yl - 0.5 ELSE yl END AS ylo,
             CASE WHEN yl = yh THEN yh + 0.5 ELSE yh END AS yhi FROM r0),
g AS (SELECT a AS x_bin, b AS y_bin,
             xlo + (a - 1) * (xhi - xlo) / 10 AS x_lower, xlo + a * (xhi - xlo) / 10 AS x_upper,
             ylo + (b - 1) * (yhi - ylo) / 10 AS y_lower, ylo + b * (yhi - ylo) / 10 AS y_upper,
             xhi, yhi
      FROM r, range(1, 11) t1(a), range(1, 11) t2(b))
SELECT CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin,
       x_lower, x_upper, y_lower, y_upper,
       CAST((SELECT count(*) FROM p WHERE p.x >= g.x_lower
             AND (p.x < g.x_upper OR (g.x_bin = 10 AND p.x <= g.xhi))
             AND p.y >= g.y_lower AND (p.y < g.y_upper OR (g.y_bin = 10 AND p.y <= g.yhi)))
            AS BIGINT) AS count
FROM g
"""


def _column_profile_sql(source: str, columns: list[str]) -> str:
    """Position, Spark type name, non-null count and rows of each column of ``source``."""
    spark_type = ("CASE any_value(typeof({c})) WHEN 'BIGINT' THEN 'bigint' "
                  "WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' "
                  "WHEN 'INTEGER' THEN 'int' END")
    return " UNION ALL ".join(
        f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
        f"{spark_type.format(c=c)} AS data_type, CAST(count({c}) AS BIGINT) AS non_null, "
        f"CAST(count(*) AS BIGINT) AS rows FROM ({source})"
        for i, c in enumerate(columns))


HEART_COLUMN_PROFILE_SQL = _column_profile_sql(HEART_CLEANED_SQL, HEART_COLUMNS)
HEPATITIS_COLUMN_PROFILE_SQL = _column_profile_sql("SELECT * FROM hepatitis_records",
                                                   ["record_id", *HEPATITIS_DATA])

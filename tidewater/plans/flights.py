"""The flight column-family table: validation, latest cells, wide table, delays.

Replays the flight table notes as Spark jobs: families created, added and
deleted per the schema-change log, puts validated against it, the newest
surviving value of each cell scanned, and delays totalled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cells
from tidewater.session import materialize
from tidewater.sources.tables import read_table

TABLE = "flight"
# Columns of the wide flight table and the cells they come from.
WIDE_COLUMNS = {
    "source": ("finfo", "source"),
    "dest": ("finfo", "dest"),
    "at": ("fsh", "at"),
    "dept": ("fsh", "dept"),
    "delay": ("fsh", "delay"),
    "revenue": ("revenue", "rs"),
}


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    puts = read_table(spark, tables_dir, "flight_cells",
                      ["put_id", "row_key", "column_name", "value", "version"])
    changes = read_table(spark, tables_dir, "flight_family_changes",
                         ["change_id", "table_name", "action", "family", "version"])
    return puts, changes


def classified_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every put with its family, qualifier, rejection reason and removal flag."""
    puts, changes = _inputs(spark, tables_dir)
    return cells.classify_puts(puts, changes, TABLE)


def flight_put_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts a column-family store would refuse, with the reason."""
    return (classified_puts(spark, tables_dir).where(F.col("reason").isNotNull())
            .select("put_id", "row_key", "column_name", "version", "reason"))


def _surviving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells.surviving_puts(classified_puts(spark, tables_dir))


def cell_scan_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest surviving value of every cell, in row-key byte order."""
    return cells.scan(_surviving(spark, tables_dir))


def cell_table_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and families existing after the whole schema-change log."""
    _, changes = _inputs(spark, tables_dir)
    return cells.catalog(changes)


def flight_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight: latest source, dest, at, dept, delay, revenue."""
    wide = cells.cells_to_table(_surviving(spark, tables_dir), WIDE_COLUMNS)
    return wide.select("row_key", "source", "dest", "at", "dept", "delay",
                       cells.first_integer(F.col("delay")).alias("delay_min"), "revenue")


def flight_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the latest integer delays, and how many flights have one."""
    return cells.total_delay(flight_wide_table(spark, tables_dir), "delay")


def flight_delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (source, dest): flights, delayed flights, total and mean delay."""
    wide = flight_wide_table(spark, tables_dir).where(
        F.col("source").isNotNull() & F.col("dest").isNotNull())
    agg = wide.groupBy("source", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("delay_min").alias("delayed_flights"),
        F.sum("delay_min").alias("total_delay"))
    return agg.withColumn("mean_delay", F.try_divide(F.col("total_delay").cast("double"),
                                                     F.col("delayed_flights")))


def flight_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys and cells of each family after every schema change of the flight table."""
    puts, changes = _inputs(spark, tables_dir)
    return cells.scans_over_time(puts, changes, TABLE)


def cell_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each flight cell held from when to when."""
    return cells.cell_history(*_inputs(spark, tables_dir), TABLE)


def write_cell_history(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the history for ``cells.scan_as_of``; fails if the folder exists.

    It is sorted by the start of each value, so a scan of an early moment skips
    the files and row groups that begin later.
    """
    (cell_history_job(spark, tables_dir).orderBy("valid_from")
     .write.mode("errorifexists").parquet(output))


def write_flight_replay(spark: SparkSession, tables_dir: str, output: str,
                        table_name: str = TABLE) -> DataFrame:
    """Replay changes and puts into the catalog table ``table_name``, in version order.

    Invalid puts go to ``rejections`` and the counts after each change to
    ``history``, both under ``output``. Returns the replayed table's scan.
    """
    puts, changes = _inputs(spark, tables_dir)
    flight_put_rejections(spark, tables_dir).write.mode("errorifexists").parquet(
        f"{output}/rejections")
    cells.replay(spark, table_name, puts, changes, TABLE)
    flight_replay_job(spark, tables_dir).write.mode("errorifexists").parquet(f"{output}/history")
    return cells.scan_table(spark, table_name)


def store_in_batches(spark: SparkSession, name: str, puts: DataFrame, batches: int) -> None:
    """Create a cell table and append valid puts in several batches, as a stream would."""
    families = [r["family"] for r in puts.select("family").distinct().collect()]
    cells.create_table(spark, name, families)
    for batch in range(batches):
        cells.put_cells(spark, name, puts.where(
            F.pmod(F.xxhash64("put_id"), F.lit(batches)) == batch))


def cell_table_compaction_job(spark: SparkSession, tables_dir: str,
                              batches: int = 4) -> DataFrame:
    """Entries of each family before and after compacting the stored flight cells.

    The puts are stored in batches in a table of this run's own, which is
    compacted, counted and dropped again.
    """
    name = f"cells_{uuid.uuid4().hex}"
    valid = classified_puts(spark, tables_dir).where(F.col("reason").isNull())
    store_in_batches(spark, name, valid, batches)
    count = F.count(F.lit(1))
    live = cell_table_catalog(spark, tables_dir).where(F.col("table_name") == TABLE)
    old = cells.compact_table(spark, name, live)
    before = spark.table(old).groupBy("family").agg(count.alias("puts_before"))
    after = spark.table(name).groupBy("family").agg(count.alias("cells_after"))
    left = F.coalesce("cells_after", F.lit(0))
    report = materialize(before.join(after, "family", "left").select(
        "family", "puts_before", left.alias("cells_after"),
        (F.col("puts_before") - left).alias("removed")))
    for table in (old, name):
        cells.drop_table(spark, table)
    return report


def write_flight_cells_job(spark: SparkSession, tables_dir: str, output: str,
                           table_name: str = TABLE) -> DataFrame:
    """Replay the notes into a catalog table and write the scan and wide table.

    Applies family adds, family deletes and puts to ``table_name`` in version
    order, and writes ``rejections``, ``scan`` (in scan order) and ``wide``
    under ``output``. Returns the one-row delay total.
    """
    flight_put_rejections(spark, tables_dir).write.mode("errorifexists").parquet(
        f"{output}/rejections")
    cells.replay(spark, table_name, *_inputs(spark, tables_dir), TABLE)
    cells.scan_table(spark, table_name).write.mode("errorifexists").parquet(f"{output}/scan")
    flight_wide_table(spark, tables_dir).write.mode("errorifexists").parquet(f"{output}/wide")
    return flight_cells_job(spark, tables_dir)


# ------------------------------------------------------------ reference SQL

_FAMILY_STATE_SQL = """
ev AS (
  SELECT table_name, family, version, change_id, action IN ('create', 'add') AS exists
  FROM flight_family_changes WHERE family IS NOT NULL AND action IN ('create', 'add', 'delete')
  UNION ALL
  SELECT d.table_name, k.family, d.version, d.change_id, false
  FROM flight_family_changes d
  JOIN (SELECT DISTINCT table_name, family FROM flight_family_changes
        WHERE family IS NOT NULL AND action IN ('create', 'add', 'delete')) k
    ON k.table_name = d.table_name
  WHERE d.action = 'drop_table'
)"""

_PUT_STATE_SQL = f"""
WITH {_FAMILY_STATE_SQL},
p AS (
  SELECT *, CASE WHEN strpos(column_name, ':') > 0 THEN split_part(column_name, ':', 1) END AS family,
         CASE WHEN strpos(column_name, ':') > 0
              THEN substr(column_name, strpos(column_name, ':') + 1) END AS qualifier
  FROM flight_cells
),
s AS (
  SELECT p.*,
    (SELECT e.exists FROM ev e WHERE e.table_name = 'flight' AND e.family = p.family
       AND e.version <= p.version ORDER BY e.version DESC, e.change_id DESC LIMIT 1) AS live,
    EXISTS (SELECT 1 FROM ev e WHERE e.table_name = 'flight' AND e.family = p.family
       AND e.version > p.version AND NOT e.exists) AS removed
  FROM p
),
c AS (
  SELECT *, CASE WHEN family IS NULL OR family = '' OR qualifier IS NULL OR qualifier = ''
                 THEN 'malformed_column'
                 WHEN live IS NOT TRUE THEN 'absent_family' END AS reason
  FROM s
)"""

FLIGHT_PUT_REJECTIONS_SQL = f"""{_PUT_STATE_SQL}
SELECT put_id, row_key, column_name, version, reason FROM c WHERE reason IS NOT NULL
"""

_LATEST_SQL = f"""{_PUT_STATE_SQL},
v AS (SELECT * FROM c WHERE reason IS NULL AND NOT removed),
l AS (
  SELECT row_key, family, qualifier, value, version,
         row_number() OVER (PARTITION BY row_key, family, qualifier
                            ORDER BY version DESC, value DESC) AS rn
  FROM v
)"""

CELL_SCAN_LATEST_SQL = f"""{_LATEST_SQL}
SELECT row_key, family, qualifier, value, version FROM l WHERE rn = 1
"""

_WIDE_SQL = f"""{_LATEST_SQL},
w AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'finfo' AND qualifier = 'source') AS source,
    max(value) FILTER (WHERE family = 'finfo' AND qualifier = 'dest') AS dest,
    max(value) FILTER (WHERE family = 'fsh' AND qualifier = 'at') AS "at",
    max(value) FILTER (WHERE family = 'fsh' AND qualifier = 'dept') AS dept,
    max(value) FILTER (WHERE family = 'fsh' AND qualifier = 'delay') AS delay,
    max(value) FILTER (WHERE family = 'revenue' AND qualifier = 'rs') AS revenue
  FROM l WHERE rn = 1 GROUP BY row_key
), wide AS (
  SELECT row_key, source, dest, "at", dept, delay,
         TRY_CAST(NULLIF(regexp_extract(delay, '-?[0-9]+', 0), '') AS BIGINT) AS delay_min,
         revenue
  FROM w
)"""

FLIGHT_WIDE_TABLE_SQL = f"{_WIDE_SQL} SELECT * FROM wide"

FLIGHT_CELLS_JOB_SQL = f"""{_WIDE_SQL}
SELECT CAST(sum(delay_min) AS BIGINT) AS total_delay, CAST(count(delay_min) AS BIGINT) AS flights
FROM wide
"""

FLIGHT_DELAY_BY_ROUTE_SQL = f"""{_WIDE_SQL}
SELECT source, dest, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(delay_min) AS BIGINT) AS delayed_flights,
       CAST(sum(delay_min) AS BIGINT) AS total_delay,
       CASE WHEN count(delay_min) > 0 THEN sum(delay_min) / count(delay_min) END AS mean_delay
FROM wide WHERE source IS NOT NULL AND dest IS NOT NULL GROUP BY source, dest
"""

FLIGHT_REPLAY_SQL = f"""{_PUT_STATE_SQL},
m AS (
  SELECT version AS as_of FROM flight_family_changes WHERE table_name = 'flight'
  UNION SELECT greatest((SELECT max(version) FROM flight_family_changes),
                        (SELECT max(version) FROM flight_cells))
), f AS (
  SELECT as_of, family FROM m, (SELECT DISTINCT family FROM ev WHERE table_name = 'flight') k
  WHERE (SELECT e.exists FROM ev e WHERE e.table_name = 'flight' AND e.family = k.family
           AND e.version <= as_of ORDER BY e.version DESC, e.change_id DESC LIMIT 1)
), d AS (
  SELECT f.as_of, f.family,
    (SELECT max(version) FROM ev e WHERE e.table_name = 'flight' AND e.family = f.family
       AND NOT e.exists AND e.version <= f.as_of) AS emptied
  FROM f
)
SELECT d.as_of, d.family, CAST(count(DISTINCT c.row_key) AS BIGINT) AS row_keys,
       CAST(count(DISTINCT (c.row_key, c.qualifier)) FILTER (WHERE c.row_key IS NOT NULL)
            AS BIGINT) AS cells
FROM d LEFT JOIN c ON c.reason IS NULL AND c.family = d.family AND c.version <= d.as_of
  AND (d.emptied IS NULL OR c.version > d.emptied)
GROUP BY d.as_of, d.family
"""

CELL_HISTORY_SQL = f"""{_PUT_STATE_SQL},
h AS (SELECT row_key, family, qualifier, version, max(value) AS value
      FROM c WHERE reason IS NULL GROUP BY row_key, family, qualifier, version)
SELECT row_key, family, qualifier, version AS valid_from,
       least(lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version),
             (SELECT min(e.version) FROM ev e WHERE e.table_name = 'flight' AND e.family = h.family
                AND NOT e.exists AND e.version > h.version)) AS valid_to, value
FROM h
"""

CELL_TABLE_COMPACTION_SQL = f"""{_LATEST_SQL},
b AS (SELECT family, count(*) AS n FROM c WHERE reason IS NULL GROUP BY family),
a AS (SELECT family, count(*) AS n FROM l WHERE rn = 1 GROUP BY family)
SELECT b.family, CAST(b.n AS BIGINT) AS puts_before, CAST(coalesce(a.n, 0) AS BIGINT) AS cells_after,
       CAST(b.n - coalesce(a.n, 0) AS BIGINT) AS removed
FROM b LEFT JOIN a USING (family)
"""

CELL_TABLE_CATALOG_SQL = f"""
WITH {_FAMILY_STATE_SQL},
o AS (
  SELECT *, lag(exists) OVER (PARTITION BY table_name, family ORDER BY version, change_id) AS prev,
         row_number() OVER (PARTITION BY table_name, family
                            ORDER BY version DESC, change_id DESC) AS last
  FROM ev
), starts AS (
  SELECT table_name, family, version FROM o WHERE exists AND (prev IS NULL OR NOT prev)
), live AS (SELECT table_name, family FROM o WHERE last = 1 AND exists)
SELECT l.table_name, l.family, max(s.version) AS since_version
FROM live l JOIN starts s USING (table_name, family)
GROUP BY l.table_name, l.family
"""

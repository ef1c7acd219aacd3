"""Sparse column-family tables kept as versioned cells.

A put is a row ``(row_key, column_name 'family:qualifier', value, version)``.
Families come and go through a schema-change log ``(change_id, table_name,
action, family, version)`` with actions ``create``, ``add``, ``delete`` and
``drop_table``. Writes are appends; the latest value of a cell is chosen on
read, which is how upserts work on plain Parquet files.

The schema log is replayed into existence intervals per family, so checking
a put is a join against a table with a few rows per family.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXISTING_ACTIONS = ("create", "add")
MALFORMED = "malformed_column"
ABSENT = "absent_family"


def family_events(changes: DataFrame) -> DataFrame:
    """One event per (table, family, change): does the family exist after it?

    ``drop_table`` becomes a removal of every family that table ever had.
    """
    fam = changes.where(F.col("family").isNotNull() & F.col("action").isin(
        *EXISTING_ACTIONS, "delete"))
    own = fam.select("table_name", "family", "version", "change_id",
                     F.col("action").isin(*EXISTING_ACTIONS).alias("exists"))
    known = fam.select("table_name", "family").distinct()
    drops = (changes.where(F.col("action") == "drop_table")
             .select("table_name", "version", "change_id")
             .join(known, "table_name")
             .select("table_name", "family", "version", "change_id",
                     F.lit(False).alias("exists")))
    return own.unionByName(drops)


def family_intervals(changes: DataFrame) -> DataFrame:
    """Existence runs ``(table_name, family, start_version, end_version)``.

    A family exists for versions in ``[start_version, end_version)``; an open
    run has a NULL end. Changes apply in (version, change_id) order, and a
    change holds at its own version. Consecutive events with the same state
    form one run, so a repeated add does not restart a family.
    """
    ev = family_events(changes)
    w = Window.partitionBy("table_name", "family").orderBy("version", "change_id")
    ev = ev.withColumn("_new_run", F.coalesce(F.lag("exists").over(w) != F.col("exists"),
                                              F.lit(True)))
    ev = ev.withColumn("_run", F.sum(F.col("_new_run").cast("int")).over(w))
    runs = ev.groupBy("table_name", "family", "_run").agg(
        F.first("exists").alias("exists"), F.min("version").alias("start_version"))
    wr = Window.partitionBy("table_name", "family").orderBy("_run")
    runs = runs.withColumn("end_version", F.lead("start_version").over(wr))
    return (runs.where("exists")
            .select("table_name", "family", "start_version", "end_version"))


def catalog(changes: DataFrame) -> DataFrame:
    """Families that exist after the whole log, with the version that began them."""
    open_runs = family_intervals(changes).where(F.col("end_version").isNull())
    return open_runs.select("table_name", "family",
                            F.col("start_version").alias("since_version"))


def split_column(c: Column) -> tuple[Column, Column]:
    """Family and qualifier around the first colon (NULL when there is no colon)."""
    has = F.instr(c, ":") > 0
    fam = F.when(has, F.substring_index(c, ":", 1))
    qual = F.when(has, F.substr(c, F.instr(c, ":") + 1))
    return fam, qual


def classify_puts(puts: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Every put with ``family``, ``qualifier``, ``reason`` and ``removed``.

    ``reason`` is NULL for a valid put, ``malformed_column`` when the column
    has no colon or an empty family or qualifier, else ``absent_family``
    when the family (case-sensitive) does not exist in ``table`` at the
    put's version. ``removed`` marks valid puts whose family is deleted
    later, and ``since_version`` tells since when the family of a valid put
    existed, and ``end_version`` when it is deleted. Puts are joined to the
    interval table by family and version range; each put matches at most one run.

    A table has few families, so each one's puts are dealt over as many parts as
    the session has shuffle partitions, and the intervals repeated for each part.
    """
    fam, qual = split_column(F.col("column_name"))
    parts = int(puts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("row_key", "version"), F.lit(parts)).cast("int")
    p = puts.withColumns({"family": fam, "qualifier": qual, "_part": part})
    malformed = (F.col("family").isNull() | (F.col("family") == "")
                 | F.col("qualifier").isNull() | (F.col("qualifier") == ""))
    runs = (family_intervals(changes).where(F.col("table_name") == table)
            .select(F.col("family").alias("_fam"), "start_version", "end_version",
                    F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_run_part")))
    cond = ((p["family"] == runs["_fam"]) & (p["_part"] == runs["_run_part"])
            & (p["version"] >= runs["start_version"])
            & (runs["end_version"].isNull() | (p["version"] < runs["end_version"])))
    joined = p.join(runs, cond, "left")
    matched = F.col("_fam").isNotNull()
    return joined.select(
        *puts.columns, "family", "qualifier",
        F.when(malformed, F.lit(MALFORMED)).when(~matched, F.lit(ABSENT)).alias("reason"),
        (matched & F.col("end_version").isNotNull()).alias("removed"),
        F.when(~malformed, F.col("start_version")).alias("since_version"),
        F.when(~malformed, F.col("end_version")).alias("end_version"))


def surviving_puts(classified: DataFrame) -> DataFrame:
    """Valid puts whose family was not deleted afterwards."""
    return classified.where(F.col("reason").isNull() & ~F.col("removed"))


def latest_cells(puts: DataFrame) -> DataFrame:
    """Newest value of every cell: greatest version, ties to the greatest value.

    One aggregate with a partial maximum per task, so a row key that
    receives a stream of updates is reduced before the shuffle.
    """
    best = F.max(F.struct("version", "value")).alias("b")
    return (puts.groupBy("row_key", "family", "qualifier").agg(best)
            .select("row_key", "family", "qualifier", F.col("b.value").alias("value"),
                    F.col("b.version").alias("version")))


def scan(puts: DataFrame) -> DataFrame:
    """``latest_cells`` in scan order: row key bytes, family, qualifier."""
    return latest_cells(puts).orderBy("row_key", "family", "qualifier")


def scans_over_time(puts: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """What a scan finds after each schema change of ``table`` and at the end.

    One row per moment and family that exists at it: as_of, family, row_keys
    and cells, both 0 while the family is empty. A moment is the version of a
    change, or the greatest version of all. A cell is there from its first put
    until its family is deleted, so one pass finds the first moment that each
    cell and row key is seen at, and the rest are sums of these counts. The
    moments, as many as schema changes, travel as one array.
    """
    valid = classify_puts(puts, changes, table).where(F.col("reason").isNull())
    versions = changes.where(F.col("table_name") == table).select("version")
    last = changes.select("version").unionByName(puts.select("version")).agg(
        F.max("version").alias("version"))
    moments = versions.unionByName(last).agg(F.array_sort(F.collect_set("version"))).scalar()

    run = ["family", "since_version"]
    found = valid.groupBy(*run, "row_key", "qualifier").agg(F.min("version").alias("version"))
    rows = found.groupBy(*run, "row_key").agg(F.min("version").alias("version"))
    seen = (found.select(*run, "version", F.lit(1).alias("cells"), F.lit(0).alias("row_keys"))
            .unionByName(rows.select(*run, "version", F.lit(0).alias("cells"),
                                     F.lit(1).alias("row_keys"))))
    first = F.get(F.filter(F.col("moments"), lambda m: m >= F.col("version")), 0)
    new = (seen.withColumn("moments", moments).withColumn("seen_at", first)
           .groupBy(*run, "seen_at").agg(F.sum("cells").alias("cells"),
                                         F.sum("row_keys").alias("row_keys")))
    live = F.filter(F.col("moments"), lambda m: (m >= F.col("start_version")) & (
        F.col("end_version").isNull() | (m < F.col("end_version"))))
    runs = (family_intervals(changes).where(F.col("table_name") == table)
            .withColumn("moments", moments)
            .select("family", F.col("start_version").alias("since_version"),
                    F.explode(live).alias("as_of")))
    counted = F.col("seen_at") <= F.col("as_of")
    return runs.join(new, run, "left").groupBy("as_of", "family").agg(
        *(F.coalesce(F.sum(F.when(counted, F.col(c))), F.lit(0)).alias(c)
          for c in ("row_keys", "cells")))


_DAY_MS = 24 * 3600 * 1000


def cell_history(puts: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """What each cell held from when to when.

    One row per cell and version of its valid puts: row_key, family, qualifier,
    valid_from, valid_to and value (the greatest of the version). ``valid_to`` is
    the version at which the cell is put again or its family deleted, NULL while
    the value stands.

    The next version is looked up within a day first and then among the first
    versions of the cell's days, so a cell with a stream of updates is dealt over
    many tasks.
    """
    cell = ["row_key", "family", "qualifier"]
    valid = (classify_puts(puts, changes, table).where(F.col("reason").isNull())
             .groupBy(*cell, "version", "end_version").agg(F.max("value").alias("value"))
             .withColumn("day", F.floor(F.col("version") / _DAY_MS)))
    days = valid.groupBy(*cell, "day").agg(F.min("version").alias("first")).select(
        *cell, "day", F.lead("first").over(Window.partitionBy(*cell).orderBy("day")).alias("later"))
    within = F.lead("version").over(Window.partitionBy(*cell, "day").orderBy("version"))
    return (valid.withColumn("within", within).join(days, [*cell, "day"])
            .select(*cell, F.col("version").alias("valid_from"),
                    F.least(F.coalesce("within", "later"), "end_version").alias("valid_to"), "value"))


def scan_as_of(history: DataFrame, version: int) -> DataFrame:
    """What a scan found at ``version``, in scan order, from a ``cell_history``."""
    return (history.where((F.col("valid_from") <= version)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
            .select("row_key", "family", "qualifier", "value", F.col("valid_from").alias("version"))
            .orderBy("row_key", "family", "qualifier"))


def cells_to_table(puts: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per row key, one column per mapped ``(family, qualifier)``.

    Each column is the latest value of its cell or NULL. A single
    aggregation by row key picks every latest value at once; row keys whose
    cells are all unmapped still get a row.
    """
    aggs = []
    for name, (family, qualifier) in mapping.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(hit, F.struct("version", "value"))).alias(name))
    wide = puts.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[F.col(f"{n}.value").alias(n) for n in mapping])


def first_integer(c: Column) -> Column:
    """The first optional-minus-then-digits run in the text, as a bigint, else NULL."""
    m = F.regexp_extract(c, "-?[0-9]+", 0)
    return F.when(m != "", m.try_cast("bigint"))


def total_delay(wide: DataFrame, col: str = "delay") -> DataFrame:
    """One row: the sum of the first integer in each ``col`` value, and how many had one."""
    d = first_integer(F.col(col))
    return wide.agg(F.sum(d).alias("total_delay"), F.count(d).alias("flights"))


scan_cells = scan


# ------------------------------------------------------ catalog-backed tables

FAMILIES_PROPERTY = "cell.families"


def create_table(spark, name: str, families) -> None:
    """Create a cell table partitioned by family, with its declared families.

    Cells are ``(row_key, qualifier, value, version)`` under a ``family``
    partition, so dropping a family is dropping a partition and a family
    filter reads only its own files. The catalog owns the files, so the cells
    of a dropped family are gone for good; name a database with a location of
    its own to keep the table there.
    """
    spark.sql(
        f"CREATE TABLE {name} (row_key STRING, qualifier STRING, value STRING, "
        f"version BIGINT, family STRING) USING parquet PARTITIONED BY (family) "
        f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{','.join(families)}')")


def table_families(spark, name: str) -> list[str]:
    """The families declared on a cell table."""
    props = spark.sql(f"SHOW TBLPROPERTIES {name}").where(
        F.col("key") == FAMILIES_PROPERTY).collect()
    text = props[0]["value"] if props else ""
    return [f for f in text.split(",") if f]


def list_tables(spark) -> list[str]:
    """Names of the cell tables in the current database."""
    names = [r["tableName"] for r in spark.sql("SHOW TABLES").collect()
             if not r["isTemporary"]]
    return [n for n in names if spark.sql(f"SHOW TBLPROPERTIES {n}").where(
        F.col("key") == FAMILIES_PROPERTY).count() > 0]


def _set_families(spark, name: str, families) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES "
              f"('{FAMILIES_PROPERTY}' = '{','.join(families)}')")


def add_family(spark, name: str, family: str) -> None:
    """Allow a new family; existing cells are untouched."""
    fams = table_families(spark, name)
    if family not in fams:
        _set_families(spark, name, fams + [family])


def drop_family(spark, name: str, family: str) -> None:
    """Remove a family and every cell in it, from all rows."""
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (family = '{family}')")
    _set_families(spark, name, [f for f in table_families(spark, name) if f != family])


def drop_table(spark, name: str) -> None:
    """Drop a cell table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def put_cells(spark, name: str, cells: DataFrame) -> None:
    """Append cells ``(row_key, family, qualifier, value, version)``.

    A put to an undeclared family is an error and nothing is written. The
    write selects the table's own column order, because ``insertInto``
    matches columns by position and the partition column comes last.
    """
    fams = table_families(spark, name)
    bad = cells.where(~F.col("family").isin(*fams) | F.col("family").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"family {bad[0]['family']!r} is not declared in table {name}")
    cells.select(*spark.table(name).columns).write.insertInto(name)


def replay(spark, name: str, puts: DataFrame, changes: DataFrame, table: str) -> None:
    """Build the catalog table ``name`` by applying changes and puts in version order.

    ``changes`` are those of ``table``, one row per schema change, and are read
    to the driver. Between two changes, all valid puts of that time are
    appended at once. A change comes before the puts of its own version. If the
    log drops the table without creating it again, no table is left.
    """
    valid = classify_puts(puts, changes, table).where(F.col("reason").isNull())
    log = changes.where(F.col("table_name") == table).orderBy("version", "change_id").collect()
    exists = False
    for change, following in zip(log, [*log[1:], None]):
        if change["action"] == "drop_table":
            drop_table(spark, name)
            exists = False
        elif change["action"] == "delete":
            if exists:
                drop_family(spark, name, change["family"])
        elif exists:
            add_family(spark, name, change["family"])
        else:
            create_table(spark, name, [change["family"]])
            exists = True
        if following and following["version"] == change["version"]:
            continue
        arrived = valid.where(F.col("version") >= change["version"])
        if following:
            arrived = arrived.where(F.col("version") < following["version"])
        if exists:
            put_cells(spark, name, arrived)


def compact_table(spark, name: str, live: DataFrame | None = None) -> str:
    """Rewrite a cell table to one entry for each cell, its newest value.

    ``live`` (family, since_version) drops cells of families that were deleted
    since, and those put before a family was added again. The compacted table is
    complete before it takes the name; the one it replaces stays under the name
    that is returned, until its owner drops it. Later puts apply as before.
    """
    cells = spark.table(name)
    if live is not None:
        cells = cells.join(live.select("family", "since_version"), "family").where(
            F.col("version") >= F.col("since_version")).drop("since_version")
    run = uuid.uuid4().hex[:12]
    new, old = f"{name}_compact_{run}", f"{name}_before_{run}"
    create_table(spark, new, table_families(spark, name))
    put_cells(spark, new, latest_cells(cells))
    spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return old


def scan_table(spark, name: str) -> DataFrame:
    """Newest value of every cell of a catalog table, in scan order."""
    return scan(spark.table(name))

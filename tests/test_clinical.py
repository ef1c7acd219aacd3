"""Clinical cleaning and chart statistics against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from tidewater.plans import clinical as c

CASES = [
    (c.heart_cleaning_job, c.HEART_CLEANED_SQL),
    (c.hepatitis_cleaning_job, c.HEPATITIS_CLEANED_SQL),
    (c.heart_trimmed_records, c.HEART_TRIMMED_SQL),
    (c.low_albumin_rows, c.LOW_ALBUMIN_SQL),
    (c.missing_value_profile, c.MISSING_VALUE_PROFILE_SQL),
    (c.heart_column_profile, c.HEART_COLUMN_PROFILE_SQL),
    (c.hepatitis_column_profile, c.HEPATITIS_COLUMN_PROFILE_SQL),
    (c.heart_correlation_matrix, c.HEART_CORRELATION_SQL),
    (c.hepatitis_correlation_matrix, c.HEPATITIS_CORRELATION_SQL),
    (c.heart_histograms, c.HEART_HISTOGRAMS_SQL),
    (c.hepatitis_histograms, c.HEPATITIS_HISTOGRAMS_SQL),
    (c.age_histogram_by_num, c.AGE_HISTOGRAM_BY_NUM_SQL),
    (c.age_oldpeak_histogram_2d, c.AGE_OLDPEAK_HISTOGRAM_2D_SQL),
    (c.heart_box_stats, c.HEART_BOX_STATS_SQL),
    (c.heart_box_outliers, c.HEART_BOX_OUTLIERS_SQL),
    (c.albumin_box_stats, c.ALBUMIN_BOX_STATS_SQL),
    (c.cp_group_means, c.CP_GROUP_MEANS_SQL),
    (c.scatter_series, c.SCATTER_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), sql, tables)


def test_distributed_quartiles_match_reference_sql(spark, data_root):
    from tidewater.operators import stats
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        vals = c._heart_stage_values(spark, tables)
        box = stats.box_stats(vals, ["stage", "column_name"])
        assert_matches(box, c.HEART_BOX_STATS_SQL, tables)


def test_cleaning_laws(spark, data_root):
    tables = os.path.join(data_root, "odd")
    hep = c.hepatitis_cleaning_job(spark, tables)
    again = c.clean_hepatitis(hep)
    assert sorted(again.collect()) == sorted(hep.collect())
    heart = c.heart_cleaning_job(spark, tables)
    kept = heart.where("ca >= 0")
    assert sorted(c.clean_heart(heart).collect()) == sorted(kept.collect())


def test_correlation_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = {(r["col_a"], r["col_b"]): r["corr"]
            for r in c.heart_correlation_matrix(spark, tables).collect()}
    assert len(rows) == 196
    for (a, b), v in rows.items():
        other = rows[(b, a)]
        assert (v is None and other is None) or abs(v - other) < 1e-12
        if a == b and v is not None:
            assert v == 1.0

"""Post reshaping and flight cell jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from tidewater.plans import flights as fl
from tidewater.plans import posts as po

CASES = [
    (po.post_type_subsets, po.POST_TYPE_SUBSETS_SQL),
    (po.photo_video_merge, po.PHOTO_VIDEO_MERGE_SQL),
    (po.posts_sorted_by_likes, po.POSTS_SORTED_BY_LIKES_SQL),
    (po.posts_transposed, po.POSTS_TRANSPOSED_SQL),
    (po.post_likes_by_type, po.POST_LIKES_BY_TYPE_SQL),
    (po.post_reshape_job, po.POST_RESHAPE_SQL),
    (fl.flight_put_rejections, fl.FLIGHT_PUT_REJECTIONS_SQL),
    (fl.cell_scan_latest, fl.CELL_SCAN_LATEST_SQL),
    (fl.flight_wide_table, fl.FLIGHT_WIDE_TABLE_SQL),
    (fl.flight_cells_job, fl.FLIGHT_CELLS_JOB_SQL),
    (fl.flight_delay_by_route, fl.FLIGHT_DELAY_BY_ROUTE_SQL),
    (po.page_format_comparison, po.PAGE_FORMAT_COMPARISON_SQL),
    (fl.cell_history_job, fl.CELL_HISTORY_SQL),
    (fl.flight_replay_job, fl.FLIGHT_REPLAY_SQL),
    (fl.cell_table_compaction_job, fl.CELL_TABLE_COMPACTION_SQL),
    (fl.cell_table_catalog, fl.CELL_TABLE_CATALOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), sql, tables)

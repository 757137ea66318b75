"""Results do not depend on how the tables are laid out: the same rows
stored as folders of many shuffled part files give the same answers."""

from __future__ import annotations

import pytest

from civicrank.plans import areas, cleaning, feeds, profiles
from tests.helpers import TABLES, diff, rows_of, same_rows

JOBS = [
    areas.area_ranking, areas.area_scorecard, areas.area_ranking_distinct, cleaning.cleaning_report,
    profiles.profile_water, profiles.profile_property, profiles.profile_ems, profiles.raw_column_profile,
    feeds.feed_ingest_summary, feeds.ingest_property_feed,
]


@pytest.fixture(scope="module")
def reshuffled(spark, tmp_path_factory):
    import os
    folder = str(tmp_path_factory.mktemp("reshuffled"))
    src = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").repartition(7).write.parquet(f"{folder}/{t}.parquet")
    return src, folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_after_reshuffling(spark, reshuffled, job):
    src, folder = reshuffled
    got, want = rows_of(job(spark, folder)), rows_of(job(spark, src))
    assert same_rows(got, want), diff(got, want)

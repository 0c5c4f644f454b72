"""Jobs over a log stored by play date prune days and give the same answers."""

import contextlib
import io
import os
import tempfile

from showpulse.plans import jobs, popularity
from showpulse.sources import log_files
from tests.conftest import assert_same_rows, data_dir


def _tables_with_day_log(spark):
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="tables-by-day-")
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != "play_log.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    log_files.load_play_log(spark, source, table_dir=os.path.join(folder, "play_log.parquet"))
    return source, folder


def test_day_partitioned_log_prunes_and_matches(spark):
    source, folder = _tables_with_day_log(spark)
    ranking = popularity.curated_popularity(spark, folder)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ranking.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(play_date" in out.getvalue()
    assert_same_rows(ranking.collect(), popularity.curated_popularity(spark, source).collect())
    assert_same_rows(jobs.popularity_backfill(spark, folder).collect(),
                     jobs.popularity_backfill(spark, source).collect())

"""The command-line runner finds every job and writes a job's result."""

from showpulse.__main__ import available_jobs, main
from showpulse.plans import popularity
from tests.conftest import assert_same_rows, data_dir


def test_every_job_is_runnable_by_name():
    jobs = available_jobs()
    assert {"curated_popularity", "run_job_queue", "serve_recommendations", "refresh_popularity"} <= set(jobs)
    assert all(callable(fn) for fn in jobs.values())


def test_runner_writes_the_result(spark, tmp_path):
    tables = data_dir("sf0.01")
    out = str(tmp_path / "top")
    main(["curated_popularity", tables, "--out", out, "--param", "k=3", "--param", "market=null"])
    want = popularity.curated_popularity(spark, tables, k=3)
    assert_same_rows(spark.read.parquet(out).collect(), want.collect())

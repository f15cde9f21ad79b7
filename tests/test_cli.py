"""The command-line runner lists and runs the jobs."""

import os

import pytest

from ratelab.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runs_a_job_and_stores_it(spark, data_root, workdir):
    base = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(base):
        pytest.skip("sf0.001 not present")
    main(["rating_stats", base, "--out", f"{workdir}/stats"])
    assert spark.read.parquet(f"{workdir}/stats").count() == 1

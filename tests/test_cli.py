"""The command line lists and runs jobs."""

from ruletag.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    names = available_jobs()
    assert "gender_model" in names and "catalog_run_all" in names
    assert all(name in out for name in names)


def test_run_job_and_write(spark, sf001, tmp_path):
    target = str(tmp_path / "overlaps")
    assert main(["band_overlaps", sf001, "--output", target]) == 0
    from ruletag import jobs

    written = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert written == sorted(map(tuple, jobs.band_overlaps(spark, sf001).collect()))

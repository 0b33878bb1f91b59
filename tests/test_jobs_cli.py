from tidewater import jobs


def test_list_names_every_job(capsys):
    jobs.main(["list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs.JOBS)
    assert all(": " in line and line.split(": ", 1)[1] for line in out)


def test_run_writes_result(spark, sf001, tmp_path):
    target = str(tmp_path / "state")
    jobs.main(["run", "cart_state", sf001, "--out", target])
    assert spark.read.parquet(target).count() == jobs.JOBS["cart_state"](spark, sf001).count()

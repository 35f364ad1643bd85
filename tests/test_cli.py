"""The command line lists jobs and runs one against a table folder."""

from fleetpulse.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "state_batch_build" in listed and "history_stream_ingest" in listed
    assert sorted(listed) == sorted(jobs())


def test_runs_a_job(spark, data_dir, capsys, scratch):
    main(["lookup_state", f"{data_dir}/sf0.001"])
    assert capsys.readouterr().out.startswith("1 rows")
    main(["sample_state", f"{data_dir}/sf0.001", "--output", f"{scratch}/out"])
    written = capsys.readouterr().out.strip()
    assert spark.read.parquet(written).count() == 3

import pyarrow.parquet as pq

from eventfuse.__main__ import available_jobs, main


def test_cli_lists_and_runs_a_job(spark, sf_small, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "normalize_raw_topic" in listed and "feed_reconnect_gaps" in listed
    assert len(available_jobs()) >= 60
    out = str(tmp_path / "hot_keys")
    assert main(["hot_keys_topk", sf_small, out]) == 0
    assert pq.read_table(out).num_rows == 10

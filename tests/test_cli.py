from agriledger.__main__ import main
from agriledger.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = f"{scratch}/finance"
    assert main(["finance_mart", "--source", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0

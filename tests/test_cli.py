import pytest

from holdfast import cli
from holdfast.plans import experiments
from tests.support import assert_tables_equal


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_writes_result_to_parquet(spark, small_dir, out):
    cli.main(["experiment_top10", small_dir, "--count", "3", "--result", out])
    assert_tables_equal(
        spark.read.parquet(out), experiments.experiment_top10(spark, small_dir, 3)
    )

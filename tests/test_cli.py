"""The command line lists the jobs and runs one over a source folder."""

from __future__ import annotations

import os

from starmart.__main__ import available_jobs, main


def test_cli_lists_and_runs_a_job(spark, data_dir, capsys):
    assert {"sales_rollup", "import_sources", "monthly_trend"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "sales_rollup" in capsys.readouterr().out
    assert main(["max_installments_by_type", os.path.join(data_dir, "odd"), "--show", "3"]) == 0
    assert "max_installments" in capsys.readouterr().out

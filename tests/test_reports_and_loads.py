"""Report outputs, check logs and the history load, read back from disk."""

from __future__ import annotations

import os

from forklens.plans import jobs
from forklens.sources.history_load import clean_table
from forklens.sources.reports import latest_run
from forklens.sources.tables import read_table


def test_history_load_writes_clean_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "load")
    counts = {(r.table_name, r.reason): r.n_rows for r in jobs.history_load(spark, odd, out_dir=out).collect()}
    for t in ("commits", "commit_parents", "tree_entries", "refs"):
        raw = read_table(spark, odd, t).count()
        clean = clean_table(spark, latest_run(spark, out), t).count()
        bad = sum(n for (name, _), n in counts.items() if name == t)
        assert clean + bad == raw
    assert os.path.isdir(f"{latest_run(spark, out).removeprefix('file:')}/commits/status=repeat")
    again = {(r.table_name, r.reason): r.n_rows for r in jobs.history_load(spark, odd, out_dir=out).collect()}
    assert again == counts


def test_watch_list_load_writes_table(spark, sf01, tmp_path):
    out = str(tmp_path / "lists")
    got = jobs.watch_list_load(spark, sf01, out_dir=out)
    assert spark.read.parquet(latest_run(spark, out)).count() == got.count() > 0


def test_command_line_lists_and_runs_a_job(spark, sf001, tmp_path, capsys):
    from forklens.__main__ import available, main

    assert {"merge_plan", "pending_commits", "commit_ingest_stream"} <= set(available())
    assert main(["--list"]) == 0
    assert "merge_plan" in capsys.readouterr().out
    out = str(tmp_path / "plan")
    assert main(["merge_plan", sf001, out]) == 0
    assert spark.read.parquet(out).count() == j_count(spark, sf001)


def j_count(spark, folder):
    return jobs.merge_plan(spark, folder).count()

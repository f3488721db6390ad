"""Streaming jobs: final tables against batch answers, and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from forklens.plans import duckdb_sql
from forklens.streaming import jobs as streams
from tests import brute
from tests.conftest import duck, duck_rows


def test_commit_ingest_keeps_first_sighting_and_restarts(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(map(tuple, streams.commit_ingest_stream(spark, odd, out_dir=out).collect()), key=str)
    expected = duck_rows(duck(odd), """SELECT repo_id, sha, arg_min(commit_ts, seen_ts), arg_min(commit_tz_min, seen_ts),
        arg_min(author_name, seen_ts), arg_min_null(author_email, seen_ts), arg_min(message, seen_ts),
        min(seen_ts), count(*) FROM commits GROUP BY repo_id, sha""")
    assert first == sorted(expected, key=str)
    # A restart on the same checkpoint finds no new input and changes nothing.
    again = sorted(map(tuple, streams.commit_ingest_stream(spark, odd, out_dir=out).collect()), key=str)
    assert again == first


def test_daily_counts_set_late_commits_apart(spark, sf01, tmp_path):
    got = {tuple(r) for r in streams.daily_commit_counts_stream(spark, sf01, out_dir=str(tmp_path / "d")).collect()}
    t = brute.Tables(sf01)
    expected: dict = {}
    for (repo, _), (ts, seen, _) in t.commits().items():
        day = ts.date()
        late = seen > dt.datetime.combine(day, dt.time()) + dt.timedelta(days=8)
        n, nl = expected.get((repo, day), (0, 0))
        expected[(repo, day)] = (n + (not late), nl + late)
    assert got == {(r, d, n, nl) for (r, d), (n, nl) in expected.items()}


def test_ref_updates_classified(spark, sf01, tmp_path):
    got = {tuple(r) for r in streams.ref_update_stream_classify(spark, sf01, out_dir=str(tmp_path / "u")).collect()}
    t = brute.Tables(sf01)
    commits = t.commits()
    parents = t.parents(commits)
    first: dict = {}
    for row in t.q("SELECT update_id, repo_id, ref_name, old_sha, new_sha, pushed_ts, received_ts FROM ref_updates"):
        if row[0] not in first or row[6] < first[row[0]][6]:
            first[row[0]] = row
    expected = set()
    for uid, repo, ref, old, new, pushed, received in first.values():
        if old is None:
            move = "created"
        elif (repo, old) not in commits or (repo, new) not in commits:
            move = "unknown"
        elif old == new:
            move = "no_change"
        elif brute.reaches(parents, commits, (repo, new), (repo, old)):
            move = "fast_forward"
        else:
            move = "forced"
        delay = (received - pushed) // dt.timedelta(seconds=1)
        expected.add((uid, repo, ref, move, delay))
    assert got == expected


def test_check_status_matches_batch(spark, odd, tmp_path):
    got = sorted(map(tuple, streams.check_status_stream(spark, odd, out_dir=str(tmp_path / "c")).collect()), key=str)
    assert got == sorted(duck_rows(duck(odd), duckdb_sql.LATEST_CHECK_STATUS), key=str)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_fork_behind_monitor(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in streams.fork_behind_monitor_stream(spark, folder, out_dir=str(tmp_path / "m")).collect()}
    t = brute.Tables(folder)
    last: dict = {}
    for repo, ref, uid, new, pushed in t.q("SELECT repo_id, ref_name, update_id, new_sha, pushed_ts FROM ref_updates"):
        if (repo, ref) not in last or (pushed, uid) > last[(repo, ref)][:2]:
            last[(repo, ref)] = (pushed, uid, new)
    # commits_behind over refs with every pushed branch moved to its last push.
    con = duck(folder)
    con.execute("CREATE TABLE pushed (repo_id BIGINT, name VARCHAR, sha VARCHAR)")
    con.executemany("INSERT INTO pushed VALUES (?, ?, ?)", [(r, n, v[2]) for (r, n), v in last.items()])
    con.execute("""CREATE TABLE refs2 AS
        SELECT DISTINCT r.repo_id, r.kind, r.name, coalesce(p.sha, r.sha) AS sha, r.updated_ts FROM refs r
        LEFT JOIN pushed p ON r.kind = 'branch' AND p.repo_id = r.repo_id AND p.name = r.name""")
    sql = duckdb_sql.COMMITS_BEHIND.replace("FROM refs", "FROM refs2")
    behind = dict(con.sql(sql).fetchall())
    ups = dict(con.sql("SELECT fork_id, coalesce(upstream_branch, 'master') FROM forks").fetchall())
    repos = dict(con.sql("SELECT fork_id, repo_id FROM forks").fetchall())
    expected = {(f, n, last.get((repos[f], ups[f]), (None,))[0]) for f, n in behind.items()}
    assert got == expected


def test_ingest_resumes_with_new_files(spark, sf01, tmp_path):
    """Input arriving in two files: the restarted stream picks up only the
    second file and ends with the same table as one pass over both."""
    import pyarrow.parquet as pq

    folder = tmp_path / "export"
    table_dir = folder / "commits.parquet"
    table_dir.mkdir(parents=True)
    rows = pq.read_table(f"{sf01}/commits.parquet")
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), table_dir / "part-0.parquet")
    out = str(tmp_path / "ingest")
    streams.commit_ingest_stream(spark, str(folder), out_dir=out).count()
    pq.write_table(rows.slice(half), table_dir / "part-1.parquet")
    resumed = sorted(map(tuple, streams.commit_ingest_stream(spark, str(folder), out_dir=out).collect()), key=str)
    whole = sorted(map(tuple, streams.commit_ingest_stream(spark, sf01, out_dir=str(tmp_path / "whole")).collect()), key=str)
    assert resumed == whole


def test_compacted_log_reads_the_same(spark, sf01, tmp_path):
    """A log compacted into a snapshot reads exactly as the batches did,
    and batches after the snapshot still win."""
    import pyarrow.parquet as pq

    from forklens.streaming import upsert_log
    from forklens.streaming.jobs import COMMIT_KEYS, FIRST_SIGHTING

    folder = tmp_path / "export"
    table_dir = folder / "commits.parquet"
    table_dir.mkdir(parents=True)
    rows = pq.read_table(f"{sf01}/commits.parquet")
    third = rows.num_rows // 3
    out = str(tmp_path / "ingest")
    pq.write_table(rows.slice(0, third), table_dir / "part-0.parquet")
    streams.commit_ingest_stream(spark, str(folder), out_dir=out).count()
    pq.write_table(rows.slice(third, third), table_dir / "part-1.parquet")
    before = sorted(map(tuple, streams.commit_ingest_stream(spark, str(folder), out_dir=out).collect()), key=str)
    upsert_log.compact_log(spark, out, COMMIT_KEYS, FIRST_SIGHTING, every=1)
    assert upsert_log._numbered_dirs(spark, f"{out}/compact", "upto=")
    assert sorted(map(tuple, upsert_log.read_log(spark, out, COMMIT_KEYS, FIRST_SIGHTING).collect()), key=str) == before
    pq.write_table(rows.slice(2 * third), table_dir / "part-2.parquet")
    resumed = sorted(map(tuple, streams.commit_ingest_stream(spark, str(folder), out_dir=out).collect()), key=str)
    whole = sorted(map(tuple, streams.commit_ingest_stream(spark, sf01, out_dir=str(tmp_path / "whole")).collect()), key=str)
    assert resumed == whole

"""A twelve-commit history with one fork, written as exported tables.

A - B - C - D - M - E - G - H - I - J   (upstream, tag at G)
     \\           /
      +--- T ----+
      \\
       F                                   (fork)

Each tree is its first parent's tree plus the listed edits.  The watch list
is parser and core; README is kept as ours and parser raises an alert.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession

from forklens.sources.tables import SCHEMAS

ORDER = ["A", "B", "F", "C", "T", "D", "M", "E", "G", "H", "I", "J"]
PARENTS = {
    "B": ["A"], "F": ["B"], "C": ["B"], "T": ["B"], "D": ["C"], "M": ["D", "T"],
    "E": ["M"], "G": ["E"], "H": ["G"], "I": ["H"], "J": ["I"],
}
EDITS = {
    "A": {"README": "r0", "core": "c0", "util": "u0", "doc": "d0", "parser": "p0"},
    "B": {"doc": "d1"},
    "F": {"README": "rF", "core": "cF", "util": "uF"},
    "C": {"util": "u1"},
    "T": {"doc": "d2", "new": "n0"},
    "D": {"README": "r1"},
    "M": {"doc": "d3", "new": "n0"},
    "E": {"core": "c1"},
    "G": {"core": "c2", "parser": "p1"},
    "H": {"doc": None, "guide": "d3"},
    "I": {"core": "c3"},
    "J": {"util": "u2"},
}
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def sha(name: str) -> str:
    return hashlib.sha1(name.encode()).hexdigest()


def blob(name: str) -> str:
    return hashlib.sha1(("blob:" + name).encode()).hexdigest()


def trees() -> dict[str, dict[str, str]]:
    out: dict[str, dict[str, str]] = {}
    for c in ORDER:
        base = dict(out[PARENTS[c][0]]) if c in PARENTS else {}
        for path, b in EDITS[c].items():
            if b is None:
                base.pop(path, None)
            else:
                base[path] = b
        out[c] = base
    return out


def write_golden(spark: SparkSession, folder: str) -> None:
    """Write every table of the golden history under ``folder``."""
    ts = {c: T0 + dt.timedelta(hours=i) for i, c in enumerate(ORDER)}
    commits = [
        (1, sha(c), ts[c], 60, ts[c], 60, "Dev", "dev@example.org", f"Commit {c}\n\nBody of {c}\n", ts[c])
        for c in ORDER
    ]
    parents = [(1, sha(c), i, sha(p)) for c, ps in PARENTS.items() for i, p in enumerate(ps)]
    entries = [(1, sha(c), path, "100644", blob(b)) for c, t in trees().items() for path, b in t.items()]
    refs = [
        (1, "branch", "fork", sha("F"), T0),
        (1, "branch", "master", sha("J"), T0),
        (1, "tag", "v1", sha("G"), T0),
    ]
    forks = [(1, 1, "owner", "fork", None, "v1", T0)]
    lists = [(1, 1, "watch", "watch.txt", "parser\ncore\n", T0)]
    rules = [(1, "README", "keep_ours"), (1, "parser", "alert")]
    runs = [(1, 1, sha("E"), "unit", 0, T0, 10)]
    logs = [(1, 0, "stdout", "ok")]
    updates = [(1, 1, "master", None, sha("J"), T0, T0)]
    data = {
        "commits": commits, "commit_parents": parents, "tree_entries": entries, "refs": refs,
        "forks": forks, "path_lists": lists, "path_rules": rules, "check_runs": runs,
        "check_logs": logs, "ref_updates": updates,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

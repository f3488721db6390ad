"""List-file parsing and subject formatting on odd inputs.

The list bodies and messages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from forklens.sources.path_lists import parse_path_lists

T = dt.datetime(2024, 1, 1)


def parse(spark, bodies):
    rows = [(i + 1, 10 + i, "watch", "w.txt", b, T) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "list_id bigint, fork_id bigint, kind string, file_name string, body string, uploaded_ts timestamp_ntz")
    out = {}
    for r in parse_path_lists(df).collect():
        out.setdefault(r.fork_id - 10, []).append((r.ord, r.path))
    return {k: [p for _, p in sorted(v)] for k, v in out.items()}


def test_line_breaks_marks_and_blanks(spark):
    got = parse(spark, [
        "\ufeffsrc/a.c\r\nsrc/b.c\r\n",   # byte-order mark, CRLF, final break
        "a\rb\nc",                          # lone CR, LF, no final break
        "a\n\n  \nA \n",                    # blank and white-space lines kept verbatim
        "",                                 # empty body: no rows
        "\n",                               # one empty line
        "x\n\n",                            # the last break is dropped, the blank line stays
    ])
    assert got[0] == ["src/a.c", "src/b.c"]
    assert got[1] == ["a", "b", "c"]
    assert got[2] == ["a", "", "  ", "A "]
    assert 3 not in got
    assert got[4] == [""]
    assert got[5] == ["x", ""]


def test_newest_upload_wins(spark):
    rows = [
        (1, 7, "watch", "old.txt", "old\n", T),
        (2, 7, "watch", "new.txt", "new\n", T + dt.timedelta(days=1)),
        (3, 7, "ignore", "i.txt", "ign\n", T),
    ]
    df = spark.createDataFrame(rows, "list_id bigint, fork_id bigint, kind string, file_name string, body string, uploaded_ts timestamp_ntz")
    got = sorted((r.kind, r.path) for r in parse_path_lists(df).collect())
    assert got == [("ignore", "ign"), ("watch", "new")]

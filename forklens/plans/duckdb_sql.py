"""The jobs' results restated as plain SQL, for DuckDB.

Each constant is one self-contained statement over the exported tables,
registered as views under their own names (commits, commit_parents,
tree_entries, refs, forks, path_lists, path_rules, check_runs, check_logs).
They are an independent statement of what the jobs compute: reachability is
a recursive CTE with set semantics instead of the segment index, numbering
is a plain window, and so on.  The tests run both engines on small tables
and compare.  They are written for clarity, not speed.
"""

from __future__ import annotations

# Named common table expressions: name -> (body, names it depends on).
_CTES: dict[str, tuple[str, tuple[str, ...]]] = {
    # One row per commit, attributes of its earliest sighting.
    "c1": (
        """SELECT repo_id, sha,
             arg_min(commit_ts, seen_ts) AS commit_ts, arg_min(commit_tz_min, seen_ts) AS commit_tz_min,
             arg_min(author_ts, seen_ts) AS author_ts, arg_min(author_tz_min, seen_ts) AS author_tz_min,
             arg_min(author_name, seen_ts) AS author_name, arg_min_null(author_email, seen_ts) AS author_email,
             arg_min(message, seen_ts) AS message
           FROM commits GROUP BY repo_id, sha""",
        (),
    ),
    # Distinct child-parent pairs with both ends exported.
    "edges": (
        """SELECT DISTINCT p.repo_id, p.sha, p.parent_sha FROM commit_parents p
           JOIN c1 a ON a.repo_id = p.repo_id AND a.sha = p.sha
           JOIN c1 b ON b.repo_id = p.repo_id AND b.sha = p.parent_sha""",
        ("c1",),
    ),
    "bn": (
        """SELECT repo_id, name, count(DISTINCT sha) AS n, min(sha) AS sha FROM refs
           WHERE kind = 'branch' GROUP BY repo_id, name""",
        (),
    ),
    "tn": (
        """SELECT repo_id, name, count(DISTINCT sha) AS n, min(sha) AS sha FROM refs
           WHERE kind = 'tag' GROUP BY repo_id, name""",
        (),
    ),
    "resolved": (
        """SELECT f.fork_id, f.repo_id,
             CASE WHEN fb.n = 1 THEN fb.sha END AS fork_sha,
             CASE WHEN ub.n = 1 THEN ub.sha END AS upstream_sha,
             CASE WHEN f.target_tag IS NOT NULL AND tg.n = 1 THEN tg.sha END AS tag_sha,
             CASE WHEN coalesce(fb.n, 0) = 0 THEN 'no_fork_branch'
                  WHEN fb.n > 1 THEN 'ambiguous_fork_branch'
                  WHEN coalesce(ub.n, 0) = 0 THEN 'no_upstream_branch'
                  WHEN ub.n > 1 THEN 'ambiguous_upstream_branch'
                  WHEN f.target_tag IS NOT NULL AND coalesce(tg.n, 0) = 0 THEN 'no_tag'
                  WHEN f.target_tag IS NOT NULL AND tg.n > 1 THEN 'ambiguous_tag' END AS error
           FROM forks f
           LEFT JOIN bn fb ON fb.repo_id = f.repo_id AND fb.name = f.fork_branch
           LEFT JOIN bn ub ON ub.repo_id = f.repo_id AND ub.name = coalesce(f.upstream_branch, 'master')
           LEFT JOIN tn tg ON tg.repo_id = f.repo_id AND tg.name = f.target_tag""",
        ("bn", "tn"),
    ),
    # Forks without a branch error (tag problems allowed).
    "ok": (
        """SELECT * FROM resolved WHERE error IS NULL OR error IN ('no_tag', 'ambiguous_tag')""",
        ("resolved",),
    ),
    # Every commit that can be a walk start: refs tips and resolved fork names.
    "tips": (
        """SELECT DISTINCT repo_id, sha AS tip FROM refs
           UNION SELECT repo_id, fork_sha FROM ok
           UNION SELECT repo_id, upstream_sha FROM ok
           UNION SELECT repo_id, tag_sha FROM ok WHERE tag_sha IS NOT NULL""",
        ("ok",),
    ),
    "anc": (
        """SELECT t.repo_id, t.tip, t.tip AS sha FROM tips t JOIN c1 c ON c.repo_id = t.repo_id AND c.sha = t.tip
           UNION
           SELECT a.repo_id, a.tip, e.parent_sha FROM anc a JOIN edges e ON e.repo_id = a.repo_id AND e.sha = a.sha""",
        ("tips", "c1", "edges"),
    ),
    "pend": (
        """SELECT o.fork_id, a.repo_id, a.sha FROM ok o
           JOIN anc a ON a.repo_id = o.repo_id AND a.tip = o.upstream_sha
           WHERE NOT EXISTS (SELECT 1 FROM anc b WHERE b.repo_id = o.repo_id AND b.tip = o.fork_sha AND b.sha = a.sha)""",
        ("ok", "anc"),
    ),
    "pending": (
        """SELECT p.fork_id, p.repo_id, p.sha, c.commit_ts,
             CAST(row_number() OVER (PARTITION BY p.fork_id ORDER BY c.commit_ts, p.sha) AS INTEGER) AS pos
           FROM pend p JOIN c1 c ON c.repo_id = p.repo_id AND c.sha = p.sha""",
        ("pend", "c1"),
    ),
    "te": ("""SELECT DISTINCT repo_id, sha, path, blob_id FROM tree_entries""", ()),
    "dedges": (
        """SELECT DISTINCT p.repo_id, p.sha, p.parent_idx, p.parent_sha FROM commit_parents p
           JOIN c1 b ON b.repo_id = p.repo_id AND b.sha = p.parent_sha""",
        ("c1",),
    ),
    "changes": (
        """WITH n AS (SELECT e.repo_id, e.sha, e.parent_idx, t.path, t.blob_id FROM dedges e
                      JOIN te t ON t.repo_id = e.repo_id AND t.sha = e.sha),
                o AS (SELECT e.repo_id, e.sha, e.parent_idx, t.path, t.blob_id FROM dedges e
                      JOIN te t ON t.repo_id = e.repo_id AND t.sha = e.parent_sha)
           SELECT coalesce(n.repo_id, o.repo_id) AS repo_id, coalesce(n.sha, o.sha) AS sha,
             coalesce(n.parent_idx, o.parent_idx) AS parent_idx, coalesce(n.path, o.path) AS path,
             CASE WHEN o.blob_id IS NULL THEN 'added' WHEN n.blob_id IS NULL THEN 'deleted' ELSE 'modified' END AS kind,
             o.blob_id AS old_blob, n.blob_id AS new_blob
           FROM n FULL OUTER JOIN o ON n.repo_id = o.repo_id AND n.sha = o.sha
             AND n.parent_idx = o.parent_idx AND n.path = o.path
           WHERE n.blob_id IS DISTINCT FROM o.blob_id""",
        ("dedges", "te"),
    ),
    "latest_lists": (
        """SELECT fork_id, kind, body FROM (
             SELECT fork_id, kind, regexp_replace(body, '^\\x{FEFF}', '') AS body,
               row_number() OVER (PARTITION BY fork_id, kind ORDER BY uploaded_ts DESC, list_id DESC) AS r
             FROM path_lists) WHERE r = 1""",
        (),
    ),
    "lists": (
        """SELECT fork_id, kind, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS ord, unnest(parts) AS path
           FROM (SELECT fork_id, kind,
                   regexp_split_to_array(regexp_replace(body, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
                 FROM latest_lists WHERE body <> '')""",
        ("latest_lists",),
    ),
    "watch": ("""SELECT fork_id, ord, path FROM lists WHERE kind = 'watch'""", ("lists",)),
    "watched": (
        """SELECT p.fork_id, p.sha, w.path, min(w.ord) AS ord FROM pending p
           JOIN changes c ON c.repo_id = p.repo_id AND c.sha = p.sha
           JOIN watch w ON w.fork_id = p.fork_id AND w.path = c.path
           GROUP BY p.fork_id, p.sha, w.path""",
        ("pending", "changes", "watch"),
    ),
    "flags": (
        """SELECT p.fork_id, p.repo_id, p.pos, p.sha, p.commit_ts,
             EXISTS (SELECT 1 FROM watched w WHERE w.fork_id = p.fork_id AND w.sha = p.sha) AS hit
           FROM pending p""",
        ("pending", "watched"),
    ),
    "first_hit": (
        """SELECT fork_id, min(pos) AS first_pos FROM flags WHERE hit GROUP BY fork_id""",
        ("flags",),
    ),
    "batched": (
        """SELECT f.*, CAST(1 + coalesce(sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (
             PARTITION BY fork_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS batch_no
           FROM flags f""",
        ("flags",),
    ),
    "plan": (
        """SELECT fork_id, batch_no,
             CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS n_clean,
             arg_min(sha, pos) FILTER (WHERE NOT hit) AS first_clean,
             arg_max(sha, pos) FILTER (WHERE NOT hit) AS last_clean,
             max(sha) FILTER (WHERE hit) AS gate_sha,
             (max(sha) FILTER (WHERE hit) IS NOT NULL AND count(*) FILTER (WHERE NOT hit) = 0) AS swept
           FROM batched GROUP BY fork_id, batch_no""",
        ("batched",),
    ),
    "merges": (
        """SELECT repo_id, sha, count(DISTINCT parent_idx) AS n FROM commit_parents
           GROUP BY repo_id, sha HAVING count(DISTINCT parent_idx) >= 2""",
        (),
    ),
    "oldest_merge": (
        """SELECT o.fork_id, arg_min(p.sha, p.pos) AS merge_sha, min(p.pos) AS merge_pos,
             count(p.sha) AS n_merges
           FROM ok o LEFT JOIN (SELECT p.* FROM pending p JOIN merges m ON m.repo_id = p.repo_id AND m.sha = p.sha) p
             ON p.fork_id = o.fork_id
           GROUP BY o.fork_id""",
        ("ok", "pending", "merges"),
    ),
    "merge_anc": (
        """SELECT m.merge_sha AS tip, o.repo_id, m.merge_sha AS sha FROM oldest_merge m JOIN ok o USING (fork_id)
           WHERE m.merge_sha IS NOT NULL
           UNION
           SELECT a.tip, a.repo_id, e.parent_sha FROM merge_anc a JOIN edges e ON e.repo_id = a.repo_id AND e.sha = a.sha""",
        ("oldest_merge", "ok", "edges"),
    ),
    "after_merge": (
        """SELECT fork_id, sha, CAST(row_number() OVER (PARTITION BY fork_id ORDER BY commit_ts, sha) AS INTEGER) AS pos
           FROM (SELECT o.fork_id, a.sha, c.commit_ts FROM ok o JOIN oldest_merge m USING (fork_id)
                 JOIN anc a ON a.repo_id = o.repo_id AND a.tip = o.upstream_sha
                 JOIN c1 c ON c.repo_id = a.repo_id AND c.sha = a.sha
                 WHERE m.merge_sha IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM merge_anc b WHERE b.repo_id = o.repo_id AND b.tip = m.merge_sha AND b.sha = a.sha))""",
        ("ok", "oldest_merge", "anc", "merge_anc", "c1"),
    ),
    # Merge base of fork tip and upstream tip.
    "common": (
        """SELECT o.fork_id, o.repo_id, a.sha FROM ok o
           JOIN anc a ON a.repo_id = o.repo_id AND a.tip = o.fork_sha
           JOIN anc b ON b.repo_id = o.repo_id AND b.tip = o.upstream_sha AND b.sha = a.sha""",
        ("ok", "anc"),
    ),
    "bases": (
        """SELECT c.fork_id, c.repo_id, c.sha FROM common c WHERE NOT EXISTS (
             SELECT 1 FROM commit_parents p JOIN common c2 ON c2.fork_id = c.fork_id AND c2.sha = p.sha
             WHERE p.repo_id = c.repo_id AND p.parent_sha = c.sha)""",
        ("common",),
    ),
    "mb": (
        """SELECT o.fork_id, x.sha AS base_sha, coalesce(n.n, 0) AS n_bases FROM ok o
           LEFT JOIN (SELECT fork_id, sha FROM (
                        SELECT b.fork_id, b.sha, row_number() OVER (
                          PARTITION BY b.fork_id ORDER BY c.commit_ts DESC, b.sha DESC) AS r
                        FROM bases b JOIN c1 c ON c.repo_id = b.repo_id AND c.sha = b.sha) WHERE r = 1) x
             ON x.fork_id = o.fork_id
           LEFT JOIN (SELECT fork_id, count(*) AS n FROM bases GROUP BY fork_id) n ON n.fork_id = o.fork_id""",
        ("ok", "bases", "c1"),
    ),
    "three": (
        """WITH roles AS (
             SELECT o.fork_id, o.repo_id, 'b' AS role, m.base_sha AS sha FROM ok o JOIN mb m USING (fork_id)
             UNION ALL SELECT fork_id, repo_id, 'o', fork_sha FROM ok
             UNION ALL SELECT fork_id, repo_id, 't', upstream_sha FROM ok),
           blobs AS (
             SELECT r.fork_id, t.path,
               max(CASE WHEN r.role = 'b' THEN t.blob_id END) AS b,
               max(CASE WHEN r.role = 'o' THEN t.blob_id END) AS o,
               max(CASE WHEN r.role = 't' THEN t.blob_id END) AS t
             FROM roles r JOIN te t ON t.repo_id = r.repo_id AND t.sha = r.sha
             GROUP BY r.fork_id, t.path)
           SELECT fork_id, path, b AS base_blob, o AS ours_blob, t AS theirs_blob,
             CASE WHEN o IS NOT DISTINCT FROM t THEN 'same' WHEN b IS NOT DISTINCT FROM t THEN 'ours'
                  WHEN b IS NOT DISTINCT FROM o THEN 'theirs' ELSE 'conflict' END AS outcome,
             CASE WHEN o IS NOT DISTINCT FROM t OR b IS NOT DISTINCT FROM t OR b IS NOT DISTINCT FROM o THEN NULL
                  WHEN b IS NULL THEN 'add_add' WHEN o IS NULL THEN 'delete_modify'
                  WHEN t IS NULL THEN 'modify_delete' ELSE 'modify_modify' END AS kind
           FROM blobs""",
        ("ok", "mb", "te"),
    ),
    "policy": (
        """SELECT t.fork_id, t.path, t.kind,
             CASE WHEN EXISTS (SELECT 1 FROM path_rules r WHERE r.fork_id = t.fork_id AND r.path = t.path
                               AND r.rule = 'keep_ours') THEN 'ours'
                  WHEN EXISTS (SELECT 1 FROM watch w WHERE w.fork_id = t.fork_id AND w.path = t.path) THEN 'manual'
                  ELSE 'theirs' END AS resolution
           FROM three t WHERE t.outcome = 'conflict'""",
        ("three", "watch"),
    ),
    "merged": (
        """SELECT * FROM (
             SELECT t.fork_id, t.path,
               CASE WHEN t.outcome IN ('same', 'ours') THEN t.ours_blob WHEN t.outcome = 'theirs' THEN t.theirs_blob
                    WHEN p.resolution IN ('ours', 'manual') THEN t.ours_blob ELSE t.theirs_blob END AS blob_id,
               coalesce(p.resolution, '') <> 'manual' AS resolved
             FROM three t LEFT JOIN policy p ON p.fork_id = t.fork_id AND p.path = t.path)
           WHERE blob_id IS NOT NULL""",
        ("three", "policy"),
    ),
    "classified": (
        """SELECT o.fork_id, o.fork_sha AS ours_sha, o.upstream_sha AS theirs_sha,
             CASE WHEN EXISTS (SELECT 1 FROM anc a WHERE a.repo_id = o.repo_id AND a.tip = o.fork_sha
                               AND a.sha = o.upstream_sha) THEN 'up_to_date'
                  WHEN EXISTS (SELECT 1 FROM anc a WHERE a.repo_id = o.repo_id AND a.tip = o.upstream_sha
                               AND a.sha = o.fork_sha) THEN 'fast_forward'
                  ELSE 'non_fast_forward' END AS result
           FROM ok o""",
        ("ok", "anc"),
    ),
    "behind": (
        """SELECT o.fork_id, CAST(count(p.sha) AS BIGINT) AS n_behind FROM ok o
           LEFT JOIN pending p ON p.fork_id = o.fork_id GROUP BY o.fork_id""",
        ("ok", "pending"),
    ),
    # Every gate merged into its fork tip: a walk seeded by the gates and the
    # fork tips, bases, then the same path-by-path comparison and policy.
    "gp": (
        """SELECT p.fork_id, p.batch_no, o.repo_id, o.fork_sha AS ours, p.gate_sha AS theirs
           FROM plan p JOIN ok o USING (fork_id) WHERE p.gate_sha IS NOT NULL""",
        ("plan", "ok"),
    ),
    "gseeds": ("""SELECT DISTINCT repo_id, ours AS tip FROM gp UNION SELECT DISTINCT repo_id, theirs FROM gp""", ("gp",)),
    "ga": (
        """SELECT s.repo_id, s.tip, s.tip AS sha FROM gseeds s JOIN c1 c ON c.repo_id = s.repo_id AND c.sha = s.tip
           UNION SELECT a.repo_id, a.tip, e.parent_sha FROM ga a JOIN edges e ON e.repo_id = a.repo_id AND e.sha = a.sha""",
        ("gseeds", "c1", "edges"),
    ),
    "gc": (
        """SELECT g.fork_id, g.batch_no, g.repo_id, a.sha FROM gp g
           JOIN ga a ON a.repo_id = g.repo_id AND a.tip = g.ours
           JOIN ga b ON b.repo_id = g.repo_id AND b.tip = g.theirs AND b.sha = a.sha""",
        ("gp", "ga"),
    ),
    "gbest": (
        """SELECT fork_id, batch_no, sha AS base FROM (
             SELECT b.*, row_number() OVER (PARTITION BY b.fork_id, b.batch_no ORDER BY k.commit_ts DESC, b.sha DESC) AS r
             FROM (SELECT c.* FROM gc c WHERE NOT EXISTS (
                     SELECT 1 FROM commit_parents p JOIN gc c2
                       ON c2.fork_id = c.fork_id AND c2.batch_no = c.batch_no AND c2.sha = p.sha
                     WHERE p.repo_id = c.repo_id AND p.parent_sha = c.sha)) b
             JOIN c1 k ON k.repo_id = b.repo_id AND k.sha = b.sha) WHERE r = 1""",
        ("gc", "c1"),
    ),
    "gpreview": (
        """WITH roles AS (
             SELECT g.fork_id, g.batch_no, g.repo_id, 'b' AS role, x.base AS sha FROM gp g JOIN gbest x USING (fork_id, batch_no)
             UNION ALL SELECT fork_id, batch_no, repo_id, 'o', ours FROM gp
             UNION ALL SELECT fork_id, batch_no, repo_id, 't', theirs FROM gp),
           blobs AS (
             SELECT r.fork_id, r.batch_no, t.path,
               max(CASE WHEN r.role = 'b' THEN t.blob_id END) AS b,
               max(CASE WHEN r.role = 'o' THEN t.blob_id END) AS o,
               max(CASE WHEN r.role = 't' THEN t.blob_id END) AS t
             FROM roles r JOIN te t ON t.repo_id = r.repo_id AND t.sha = r.sha GROUP BY r.fork_id, r.batch_no, t.path),
           labelled AS (
             SELECT fork_id, batch_no, path,
               CASE WHEN o IS NOT DISTINCT FROM t THEN 'same' WHEN b IS NOT DISTINCT FROM t THEN 'ours'
                    WHEN b IS NOT DISTINCT FROM o THEN 'theirs' ELSE 'conflict' END AS outcome,
               CASE WHEN o IS NOT DISTINCT FROM t OR b IS NOT DISTINCT FROM t OR b IS NOT DISTINCT FROM o THEN NULL
                    WHEN b IS NULL THEN 'add_add' WHEN o IS NULL THEN 'delete_modify'
                    WHEN t IS NULL THEN 'modify_delete' ELSE 'modify_modify' END AS kind
             FROM blobs)
           SELECT l.fork_id, l.batch_no, l.path, l.outcome, l.kind,
             CASE WHEN l.outcome <> 'conflict' THEN NULL
                  WHEN EXISTS (SELECT 1 FROM path_rules r WHERE r.fork_id = l.fork_id AND r.path = l.path
                               AND r.rule = 'keep_ours') THEN 'ours'
                  WHEN EXISTS (SELECT 1 FROM watch w WHERE w.fork_id = l.fork_id AND w.path = l.path) THEN 'manual'
                  ELSE 'theirs' END AS resolution
           FROM labelled l WHERE l.outcome <> 'same'""",
        ("gp", "gbest", "te", "watch"),
    ),
    # Batch statuses for suite 'unit': the first batch not accepted blocks the rest.
    "gstatus": (
        """WITH own AS (
             SELECT p.fork_id, p.batch_no, p.gate_sha, l.run_id,
               CASE WHEN p.gate_sha IS NULL THEN 'accepted'
                    WHEN EXISTS (SELECT 1 FROM gpreview g WHERE g.fork_id = p.fork_id AND g.batch_no = p.batch_no
                                 AND g.outcome = 'conflict') THEN 'conflict'
                    WHEN l.run_id IS NULL THEN 'unchecked'
                    WHEN l.exit_code IS NULL OR l.exit_code <> 0 THEN 'check_failed'
                    ELSE 'accepted' END AS st
             FROM plan p LEFT JOIN latest_runs l ON l.fork_id = p.fork_id AND l.sha = p.gate_sha AND l.suite = 'unit'),
           blk AS (SELECT fork_id, min(batch_no) AS stop FROM own WHERE st <> 'accepted' GROUP BY fork_id),
           fin AS (SELECT o.*, CASE WHEN b.stop IS NOT NULL AND o.batch_no > b.stop THEN 'not_reached' ELSE o.st END AS status
                   FROM own o LEFT JOIN blk b USING (fork_id))
           SELECT fork_id, batch_no, gate_sha, status,
             CASE WHEN status = 'check_failed' OR (status = 'accepted' AND gate_sha IS NOT NULL) THEN run_id END AS run_id
           FROM fin""",
        ("plan", "gpreview", "latest_runs"),
    ),
    # Commit subjects: first paragraph, one line, trimmed (not padded).
    "subjects": (
        """SELECT repo_id, sha, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(message, '^\\s+', ''), '\r\n', '\n', 'g'), '\r', '\n', 'g'),
             '\n[ \t\f\v]*(\n|$)(?s:.*)', ''), '\n', ' ', 'g'), '\\s+$', '') AS subj
           FROM c1""",
        ("c1",),
    ),
    "latest_runs": (
        """SELECT fork_id, sha, suite, max(run_id) AS run_id, arg_max_null(exit_code, run_id) AS exit_code,
             count(*) AS n_runs
           FROM check_runs GROUP BY fork_id, sha, suite""",
        (),
    ),
}


def _with(*names: str) -> str:
    """A WITH RECURSIVE clause holding ``names`` and everything they use."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _CTES[n][1]:
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    recursive = {"anc", "merge_anc", "ga"}
    parts = []
    for n in order:
        body = _CTES[n][0]
        heads = {"anc": "anc(repo_id, tip, sha)", "ga": "ga(repo_id, tip, sha)", "merge_anc": "merge_anc(tip, repo_id, sha)"}
        head = heads.get(n, n)
        parts.append(f"{head} AS (\n{body}\n)")
    kw = "WITH RECURSIVE" if recursive & set(order) else "WITH"
    return f"{kw} " + ",\n".join(parts) + "\n"


RESOLVE_FORK_REFS = _with("resolved") + "SELECT fork_id, repo_id, fork_sha, upstream_sha, tag_sha, error FROM resolved"

ANCESTORS_OF_TIPS = (
    "WITH RECURSIVE c1 AS (" + _CTES["c1"][0] + "), edges AS (" + _CTES["edges"][0] + "),\n"
    "rt AS (SELECT DISTINCT repo_id, sha AS tip FROM refs),\n"
    "a(repo_id, tip, sha) AS (SELECT t.repo_id, t.tip, t.tip FROM rt t JOIN c1 c ON c.repo_id = t.repo_id AND c.sha = t.tip\n"
    "  UNION SELECT a.repo_id, a.tip, e.parent_sha FROM a JOIN edges e ON e.repo_id = a.repo_id AND e.sha = a.sha)\n"
    "SELECT repo_id, tip AS tip_sha, sha FROM a"
)

PENDING_COMMITS = _with("pending") + "SELECT fork_id, pos, sha, commit_ts FROM pending"

COMMITS_BEHIND = _with("behind") + "SELECT fork_id, n_behind FROM behind"

COMMITS_TO_TAG = _with("pending") + """SELECT o.fork_id,
  CASE WHEN o.tag_sha IS NOT NULL THEN CAST((SELECT count(*) FROM pending p JOIN anc a
    ON a.repo_id = p.repo_id AND a.tip = o.tag_sha AND a.sha = p.sha WHERE p.fork_id = o.fork_id) AS BIGINT) END AS n_to_tag
FROM ok o"""

AHEAD_BEHIND = _with("behind") + """SELECT b.fork_id, b.n_behind,
  CAST((SELECT count(*) FROM anc a WHERE a.repo_id = o.repo_id AND a.tip = o.fork_sha AND NOT EXISTS (
     SELECT 1 FROM anc u WHERE u.repo_id = o.repo_id AND u.tip = o.upstream_sha AND u.sha = a.sha)) AS BIGINT) AS n_ahead
FROM behind b JOIN ok o USING (fork_id)"""

PENDING_LOOKAHEAD = _with("pending") + "SELECT fork_id, pos, sha, commit_ts FROM pending WHERE pos <= 2000"

OLDEST_PENDING_MERGE = _with("oldest_merge") + (
    "SELECT fork_id, merge_sha, CAST(merge_pos AS INTEGER) AS merge_pos, CAST(n_merges AS BIGINT) AS n_merges FROM oldest_merge"
)

COMMITS_AFTER_MERGE = _with("after_merge") + "SELECT fork_id, pos, sha FROM after_merge"

ORPHAN_PARENT_EDGES = """WITH e AS (SELECT DISTINCT repo_id, sha, parent_idx, parent_sha FROM commit_parents),
k AS (SELECT DISTINCT repo_id, sha FROM commits)
SELECT e.repo_id, e.sha, e.parent_idx, e.parent_sha,
  EXISTS (SELECT 1 FROM k WHERE k.repo_id = e.repo_id AND k.sha = e.sha) AS child_known
FROM e WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.repo_id = e.repo_id AND k.sha = e.parent_sha)"""

ROOT_COMMITS = _with("c1") + """SELECT c.repo_id, c.sha, c.commit_ts,
  CAST(count(*) OVER (PARTITION BY c.repo_id) AS BIGINT) AS n_roots
FROM c1 c WHERE NOT EXISTS (SELECT 1 FROM commit_parents p WHERE p.repo_id = c.repo_id AND p.sha = c.sha)"""

CLOCK_SKEW_EDGES = _with("dedges") + """SELECT e.repo_id, e.sha, e.parent_idx, e.parent_sha,
  CAST(floor(epoch_us(p.commit_ts - c.commit_ts) / 1000000.0) AS BIGINT) AS skew_seconds
FROM dedges e JOIN c1 c ON c.repo_id = e.repo_id AND c.sha = e.sha
JOIN c1 p ON p.repo_id = e.repo_id AND p.sha = e.parent_sha
WHERE c.commit_ts < p.commit_ts"""

MERGE_COMMIT_INVENTORY = _with("c1") + """, e AS (SELECT DISTINCT repo_id, sha, parent_idx, parent_sha FROM commit_parents)
SELECT e.repo_id, e.sha, CAST(count(*) AS INTEGER) AS n_parents,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c1 k WHERE k.repo_id = e.repo_id AND k.sha = e.parent_sha)) AS INTEGER) AS n_known
FROM e WHERE EXISTS (SELECT 1 FROM c1 k WHERE k.repo_id = e.repo_id AND k.sha = e.sha)
GROUP BY e.repo_id, e.sha HAVING count(*) >= 2"""

COMMIT_GENERATION = _with("edges") + """, g(repo_id, sha, n) AS (
  SELECT c.repo_id, c.sha, 1 FROM c1 c WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.repo_id = c.repo_id AND e.sha = c.sha)
  UNION SELECT e.repo_id, e.sha, g.n + 1 FROM g JOIN edges e ON e.repo_id = g.repo_id AND e.parent_sha = g.sha)
SELECT repo_id, sha, CAST(max(n) AS BIGINT) AS generation FROM g GROUP BY repo_id, sha"""
COMMIT_GENERATION = COMMIT_GENERATION.replace("WITH ", "WITH RECURSIVE ", 1)

SHA_PREFIX_COLLISIONS = """SELECT repo_id, substr(sha, 1, 6) AS prefix, CAST(count(DISTINCT sha) AS BIGINT) AS n_shas
FROM commits GROUP BY repo_id, substr(sha, 1, 6) HAVING count(DISTINCT sha) >= 2"""

CHANGED_PATHS = _with("changes") + "SELECT repo_id, sha, parent_idx, path, kind, old_blob, new_blob FROM changes"

WATCH_LIST_LOAD = _with("lists") + "SELECT fork_id, kind, ord, path FROM lists"

WATCHED_CHANGES = _with("watched") + "SELECT fork_id, sha, path, ord FROM watched"

FLAG_WATCHED_COMMITS = _with("flags") + "SELECT fork_id, pos, sha, hit FROM flags"

FIRST_WATCHED_COMMIT = _with("first_hit") + """SELECT o.fork_id, f.sha AS first_sha, h.first_pos
FROM ok o LEFT JOIN first_hit h USING (fork_id) LEFT JOIN flags f ON f.fork_id = o.fork_id AND f.pos = h.first_pos"""

STEPS_THROUGH_FIRST_HIT = _with("first_hit") + """SELECT f.fork_id, f.pos, f.sha, f.hit FROM flags f
LEFT JOIN first_hit h USING (fork_id) WHERE h.first_pos IS NULL OR f.pos <= h.first_pos"""

CLEAN_PREFIX = _with("first_hit") + """SELECT f.fork_id, f.pos, f.sha FROM flags f
LEFT JOIN first_hit h USING (fork_id) WHERE h.first_pos IS NULL OR f.pos < h.first_pos"""

MERGE_PLAN = _with("plan") + "SELECT fork_id, batch_no, n_clean, first_clean, last_clean, gate_sha, swept FROM plan"

ALERT_PATH_HITS = _with("flags", "changes") + """SELECT DISTINCT f.fork_id, f.pos, f.sha, c.path, k.message
FROM flags f JOIN changes c ON c.repo_id = f.repo_id AND c.sha = f.sha
JOIN path_rules r ON r.fork_id = f.fork_id AND r.path = c.path AND r.rule = 'alert'
JOIN c1 k ON k.repo_id = f.repo_id AND k.sha = f.sha
WHERE f.hit"""

EXACT_RENAMES = _with("changes") + """, d AS (SELECT repo_id, sha, parent_idx, old_blob AS blob_id, path,
    row_number() OVER (PARTITION BY repo_id, sha, parent_idx, old_blob ORDER BY path) AS k FROM changes WHERE kind = 'deleted'),
a AS (SELECT repo_id, sha, parent_idx, new_blob AS blob_id, path,
    row_number() OVER (PARTITION BY repo_id, sha, parent_idx, new_blob ORDER BY path) AS k FROM changes WHERE kind = 'added')
SELECT d.repo_id, d.sha, d.parent_idx, d.path AS old_path, a.path AS new_path, d.blob_id
FROM d JOIN a ON a.repo_id = d.repo_id AND a.sha = d.sha AND a.parent_idx = d.parent_idx AND a.blob_id = d.blob_id AND a.k = d.k"""

FORK_DIVERGENCE_SUMMARY = _with("behind", "first_hit") + """SELECT r.fork_id,
  CASE WHEN r.error IN ('no_tag', 'ambiguous_tag') THEN NULL ELSE r.error END AS error,
  b.n_behind AS commits_behind, f.sha AS first_watched_sha
FROM resolved r LEFT JOIN behind b USING (fork_id) LEFT JOIN first_hit h USING (fork_id)
LEFT JOIN flags f ON f.fork_id = h.fork_id AND f.pos = h.first_pos"""

FORK_STALENESS = _with("pending") + """SELECT o.fork_id, cf.commit_ts AS fork_tip_ts, cu.commit_ts AS upstream_tip_ts,
  p.commit_ts AS behind_since,
  CAST(floor(epoch_us(cu.commit_ts - p.commit_ts) / 86400000000.0) AS BIGINT) AS lag_days
FROM ok o LEFT JOIN c1 cf ON cf.repo_id = o.repo_id AND cf.sha = o.fork_sha
LEFT JOIN c1 cu ON cu.repo_id = o.repo_id AND cu.sha = o.upstream_sha
LEFT JOIN pending p ON p.fork_id = o.fork_id AND p.pos = 1"""

WATCHED_PATH_CHURN = _with("watched") + """SELECT w.fork_id, w.path, min(w.ord) AS ord,
  CAST(count(DISTINCT w.sha) AS BIGINT) AS n_commits, min(p.pos) AS first_pos, max(p.pos) AS last_pos
FROM watched w JOIN pending p ON p.fork_id = w.fork_id AND p.sha = w.sha GROUP BY w.fork_id, w.path"""

LATEST_CHECK_STATUS = _with("latest_runs") + """SELECT fork_id, sha, suite, run_id AS latest_run_id, exit_code,
  CASE WHEN exit_code IS NULL THEN 'died' WHEN exit_code = 0 THEN 'passed' ELSE 'failed' END AS status,
  CAST(n_runs AS BIGINT) AS n_runs FROM latest_runs"""

FLAKY_CHECKS = _with("latest_runs") + """SELECT r.fork_id, r.sha, r.suite,
  CAST(count(*) FILTER (WHERE r.exit_code = 0) AS BIGINT) AS n_pass,
  CAST(count(*) FILTER (WHERE r.exit_code IS NULL OR r.exit_code <> 0) AS BIGINT) AS n_fail,
  any_value(CASE WHEN l.exit_code IS NULL THEN 'died' WHEN l.exit_code = 0 THEN 'passed' ELSE 'failed' END) AS final_status
FROM check_runs r JOIN latest_runs l USING (fork_id, sha, suite)
GROUP BY r.fork_id, r.sha, r.suite
HAVING count(*) FILTER (WHERE r.exit_code = 0) > 0 AND count(*) FILTER (WHERE r.exit_code IS NULL OR r.exit_code <> 0) > 0"""

CHECK_LOG_REPORT = """WITH l AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, stream, line FROM check_logs
  WHERE line IS NOT NULL AND line <> '' AND run_id IN (SELECT run_id FROM check_runs)),
n AS (SELECT run_id, stream, line, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS line_no FROM l)
SELECT run_id, line_no, stream, '[' || lpad(CAST(line_no AS VARCHAR), CAST(greatest(4, length(CAST(line_no AS VARCHAR))) AS INTEGER), '0') || ']: ' || line AS text
FROM n"""

CLASSIFY_MERGE = _with("classified") + "SELECT fork_id, ours_sha, theirs_sha, result FROM classified"

MERGE_BASE = _with("mb") + "SELECT fork_id, base_sha, CAST(n_bases AS BIGINT) AS n_bases FROM mb"

THREE_WAY_PATHS = _with("three") + "SELECT fork_id, path, base_blob, ours_blob, theirs_blob, outcome, kind FROM three"

CONFLICT_POLICY = _with("policy") + "SELECT fork_id, path, kind, resolution FROM policy"

MERGED_SNAPSHOT = _with("merged") + "SELECT fork_id, path, blob_id, resolved FROM merged"

MERGE_STATUS = _with("merged") + """, ours AS (SELECT fork_id, path, ours_blob FROM three WHERE ours_blob IS NOT NULL)
SELECT * FROM (
  SELECT coalesce(m.fork_id, o.fork_id) AS fork_id, coalesce(m.path, o.path) AS path,
    CASE WHEN m.resolved = false THEN 'conflicted' WHEN o.ours_blob IS NULL THEN 'added'
         WHEN m.blob_id IS NULL THEN 'deleted' WHEN m.blob_id <> o.ours_blob THEN 'modified' END AS state
  FROM merged m FULL OUTER JOIN ours o ON o.fork_id = m.fork_id AND o.path = m.path)
WHERE state IS NOT NULL"""

CONFLICT_FORECAST = _with("classified", "policy") + """SELECT c.fork_id,
  CASE WHEN c.result = 'non_fast_forward' AND EXISTS (SELECT 1 FROM policy p WHERE p.fork_id = c.fork_id)
       THEN 'conflicts' ELSE c.result END AS merge_result,
  CAST(m.n_bases AS BIGINT) AS n_bases,
  CAST(CASE WHEN c.result = 'non_fast_forward' THEN (SELECT count(*) FROM policy p WHERE p.fork_id = c.fork_id) ELSE 0 END AS BIGINT) AS n_conflicts,
  CAST(CASE WHEN c.result = 'non_fast_forward' THEN (SELECT count(*) FROM policy p WHERE p.fork_id = c.fork_id AND p.resolution = 'ours') ELSE 0 END AS BIGINT) AS n_ours,
  CAST(CASE WHEN c.result = 'non_fast_forward' THEN (SELECT count(*) FROM policy p WHERE p.fork_id = c.fork_id AND p.resolution = 'manual') ELSE 0 END AS BIGINT) AS n_manual,
  CAST(CASE WHEN c.result = 'non_fast_forward' THEN (SELECT count(*) FROM policy p WHERE p.fork_id = c.fork_id AND p.resolution = 'theirs') ELSE 0 END AS BIGINT) AS n_theirs
FROM classified c JOIN mb m USING (fork_id)"""

FORK_UPSTREAM_DIFF = _with("ok", "te") + """, f AS (SELECT o.fork_id, t.path, t.blob_id FROM ok o JOIN te t ON t.repo_id = o.repo_id AND t.sha = o.fork_sha),
u AS (SELECT o.fork_id, t.path, t.blob_id FROM ok o JOIN te t ON t.repo_id = o.repo_id AND t.sha = o.upstream_sha)
SELECT coalesce(f.fork_id, u.fork_id) AS fork_id, coalesce(f.path, u.path) AS path,
  CASE WHEN f.blob_id IS NULL THEN 'added' WHEN u.blob_id IS NULL THEN 'deleted' ELSE 'modified' END AS kind,
  f.blob_id AS fork_blob, u.blob_id AS upstream_blob
FROM f FULL OUTER JOIN u ON f.fork_id = u.fork_id AND f.path = u.path
WHERE f.blob_id IS DISTINCT FROM u.blob_id"""

WATCHED_FILE_DRIFT = _with("ok", "te", "watch") + """, lines AS (SELECT w.fork_id, w.path, min(w.ord) AS ord
  FROM watch w JOIN ok o USING (fork_id) GROUP BY w.fork_id, w.path)
SELECT l.fork_id, l.path, l.ord,
  CASE WHEN f.blob_id IS NULL AND u.blob_id IS NULL THEN 'missing_both' WHEN f.blob_id IS NULL THEN 'missing_in_fork'
       WHEN u.blob_id IS NULL THEN 'missing_upstream' WHEN f.blob_id = u.blob_id THEN 'same' ELSE 'differs' END AS state
FROM lines l JOIN ok o USING (fork_id)
LEFT JOIN te f ON f.repo_id = o.repo_id AND f.sha = o.fork_sha AND f.path = l.path
LEFT JOIN te u ON u.repo_id = o.repo_id AND u.sha = o.upstream_sha AND u.path = l.path"""

REPO_DIVERGENCE_ROLLUP = _with("classified", "behind", "first_hit") + """SELECT r.repo_id,
  CAST(count(*) AS BIGINT) AS n_forks,
  CAST(count(*) FILTER (WHERE r.error IS NOT NULL AND r.error NOT IN ('no_tag', 'ambiguous_tag')) AS BIGINT) AS n_errors,
  CAST(count(*) FILTER (WHERE c.result = 'up_to_date') AS BIGINT) AS n_up_to_date,
  CAST(count(*) FILTER (WHERE c.result = 'fast_forward') AS BIGINT) AS n_fast_forward,
  CAST(count(*) FILTER (WHERE c.result = 'non_fast_forward') AS BIGINT) AS n_non_ff,
  CAST(coalesce(sum(b.n_behind), 0) AS BIGINT) AS total_behind,
  CAST(coalesce(max(b.n_behind), 0) AS BIGINT) AS max_behind,
  CAST(count(h.first_pos) AS BIGINT) AS n_with_hit
FROM resolved r LEFT JOIN classified c USING (fork_id) LEFT JOIN behind b USING (fork_id)
LEFT JOIN first_hit h USING (fork_id) GROUP BY r.repo_id"""

CHECK_COVERAGE = _with("plan", "latest_runs") + """SELECT p.fork_id,
  CAST(count(p.gate_sha) AS BIGINT) AS n_gates,
  CAST(count(l.run_id) AS BIGINT) AS n_checked,
  CAST(count(*) FILTER (WHERE l.exit_code = 0) AS BIGINT) AS n_passing
FROM plan p LEFT JOIN latest_runs l ON l.fork_id = p.fork_id AND l.sha = p.gate_sha AND l.suite = 'unit'
GROUP BY p.fork_id"""

COMMIT_LOG_LINES = _with("flags") + """, s AS (
  SELECT f.fork_id, f.pos, f.sha,
    strftime(c.commit_ts + to_minutes(CAST(c.commit_tz_min AS BIGINT)), '%Y-%m-%dT%H:%M:%S') AS local_time,
    regexp_replace(c.message, '^\\s+', '') AS m
  FROM flags f JOIN c1 c ON c.repo_id = f.repo_id AND c.sha = f.sha),
h AS (SELECT *, regexp_replace(regexp_replace(
                 regexp_replace(regexp_replace(m, '\r\n', '\n', 'g'), '\r', '\n', 'g'),
                 '\n[ \t\f\v]*(\n|$)(?s:.*)', ''), '\n', ' ', 'g') AS one FROM s),
t AS (SELECT *, rpad(regexp_replace(one, '\\s+$', ''), 40, ' ') AS subject FROM h)
SELECT fork_id, pos, sha, local_time, subject,
  chr(9) || local_time || ' ' || substr(sha, 1, 6) || ' ' || subject AS line FROM t"""


HISTORY_LOAD = """WITH ck AS (SELECT DISTINCT repo_id, sha FROM commits),
c_good AS (SELECT * FROM commits WHERE coalesce(regexp_full_match(sha, '[0-9a-f]{40}'), false)),
p_good AS (SELECT * FROM commit_parents
           WHERE coalesce(regexp_full_match(sha, '[0-9a-f]{40}') AND regexp_full_match(parent_sha, '[0-9a-f]{40}'), false)),
p_first AS (SELECT DISTINCT ON (repo_id, sha, parent_idx) * FROM p_good),
t_good AS (SELECT * FROM tree_entries WHERE coalesce(regexp_full_match(sha, '[0-9a-f]{40}'), false)),
t_first AS (SELECT DISTINCT ON (repo_id, sha, path) * FROM t_good),
r_good AS (SELECT * FROM refs WHERE coalesce(regexp_full_match(sha, '[0-9a-f]{40}'), false)),
r_first AS (SELECT DISTINCT * FROM r_good),
counts AS (
  SELECT 'commits' AS t, 'bad_sha' AS r, (SELECT count(*) FROM commits) - (SELECT count(*) FROM c_good) AS n
  UNION ALL SELECT 'commits', 'repeat', (SELECT count(*) FROM c_good) - (SELECT count(*) FROM (SELECT DISTINCT repo_id, sha FROM c_good))
  UNION ALL SELECT 'commit_parents', 'bad_sha', (SELECT count(*) FROM commit_parents) - (SELECT count(*) FROM p_good)
  UNION ALL SELECT 'commit_parents', 'repeat', (SELECT count(*) FROM p_good) - (SELECT count(*) FROM p_first)
  UNION ALL SELECT 'commit_parents', 'missing_parent', (SELECT count(*) FROM p_first p
    WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.repo_id = p.repo_id AND ck.sha = p.parent_sha))
  UNION ALL SELECT 'commit_parents', 'orphan', (SELECT count(*) FROM p_first p
    WHERE EXISTS (SELECT 1 FROM ck WHERE ck.repo_id = p.repo_id AND ck.sha = p.parent_sha)
      AND NOT EXISTS (SELECT 1 FROM ck WHERE ck.repo_id = p.repo_id AND ck.sha = p.sha))
  UNION ALL SELECT 'tree_entries', 'bad_sha', (SELECT count(*) FROM tree_entries) - (SELECT count(*) FROM t_good)
  UNION ALL SELECT 'tree_entries', 'repeat', (SELECT count(*) FROM t_good) - (SELECT count(*) FROM t_first)
  UNION ALL SELECT 'tree_entries', 'orphan', (SELECT count(*) FROM t_first t
    WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.repo_id = t.repo_id AND ck.sha = t.sha))
  UNION ALL SELECT 'refs', 'bad_sha', (SELECT count(*) FROM refs) - (SELECT count(*) FROM r_good)
  UNION ALL SELECT 'refs', 'repeat', (SELECT count(*) FROM r_good) - (SELECT count(*) FROM r_first)
  UNION ALL SELECT 'refs', 'orphan', (SELECT count(*) FROM r_first t
    WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.repo_id = t.repo_id AND ck.sha = t.sha)))
SELECT t AS table_name, r AS reason, CAST(n AS BIGINT) AS n_rows FROM counts WHERE n > 0"""

GATE_CHECK_LATENCY = _with("plan", "c1") + """, r AS (SELECT fork_id, sha, min(started_ts) AS first_run_ts, count(*) AS n_runs
  FROM check_runs GROUP BY fork_id, sha)
SELECT p.fork_id, p.batch_no, p.gate_sha, r.first_run_ts,
  CAST(floor(epoch_us(r.first_run_ts - c.commit_ts) / 1000000.0) AS BIGINT) AS latency_seconds, CAST(r.n_runs AS BIGINT) AS n_runs
FROM plan p JOIN r ON r.fork_id = p.fork_id AND r.sha = p.gate_sha
JOIN forks f ON f.fork_id = p.fork_id
LEFT JOIN c1 c ON c.repo_id = f.repo_id AND c.sha = p.gate_sha"""

FILE_LOG_LINES = _with("pending", "changes", "watch") + """, j AS (
  SELECT p.fork_id, p.sha, c.parent_idx, c.path,
    EXISTS (SELECT 1 FROM watch w WHERE w.fork_id = p.fork_id AND w.path = c.path) AS watched
  FROM pending p JOIN changes c ON c.repo_id = p.repo_id AND c.sha = p.sha)
SELECT fork_id, sha, parent_idx, path, watched,
  (CASE WHEN watched THEN '*' ELSE '' END) || chr(9) || chr(9) || path AS line FROM j"""

CONFLICT_HOTSPOTS_TOP = _with("three") + """, cnt AS (
  SELECT o.repo_id, t.path, count(DISTINCT t.fork_id) AS n FROM three t JOIN ok o USING (fork_id)
  WHERE t.outcome = 'conflict' GROUP BY o.repo_id, t.path),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY n DESC, path) AS r FROM cnt)
SELECT repo_id, CAST(r AS INTEGER) AS rank, path, CAST(n AS BIGINT) AS n_forks FROM ranked WHERE r <= 10"""

TAG_CATCH_UP_PLAN = _with("flags") + """, tf AS (
  SELECT f.fork_id, f.sha, f.hit,
    row_number() OVER (PARTITION BY f.fork_id ORDER BY f.commit_ts, f.sha) AS pos
  FROM flags f JOIN ok o USING (fork_id)
  JOIN anc a ON a.repo_id = o.repo_id AND a.tip = o.tag_sha AND a.sha = f.sha
  WHERE o.tag_sha IS NOT NULL),
tb AS (SELECT tf.*, CAST(1 + coalesce(sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (
    PARTITION BY fork_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS batch_no FROM tf)
SELECT fork_id, batch_no,
  CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS n_clean,
  arg_min(sha, pos) FILTER (WHERE NOT hit) AS first_clean,
  arg_max(sha, pos) FILTER (WHERE NOT hit) AS last_clean,
  max(sha) FILTER (WHERE hit) AS gate_sha,
  (max(sha) FILTER (WHERE hit) IS NOT NULL AND count(*) FILTER (WHERE NOT hit) = 0) AS swept
FROM tb GROUP BY fork_id, batch_no"""

NEXT_STEP_AFTER_MERGE = _with("after_merge", "changes", "watch") + """, firsts AS (
  SELECT m.fork_id, a.sha AS next_sha FROM oldest_merge m LEFT JOIN after_merge a ON a.fork_id = m.fork_id AND a.pos = 1
  WHERE m.merge_sha IS NOT NULL)
SELECT f.fork_id, f.next_sha,
  CASE WHEN f.next_sha IS NULL THEN NULL ELSE EXISTS (
    SELECT 1 FROM changes c JOIN ok o ON o.repo_id = c.repo_id
    JOIN watch w ON w.fork_id = f.fork_id AND w.path = c.path
    WHERE o.fork_id = f.fork_id AND c.sha = f.next_sha) END AS is_hit
FROM firsts f"""

GATE_MERGE_PREVIEW = _with("gpreview") + "SELECT fork_id, batch_no, path, outcome, kind, resolution FROM gpreview"

MERGE_PROGRESS = _with("gstatus") + "SELECT fork_id, batch_no, gate_sha, status, run_id FROM gstatus"

CATCH_UP_PLAN = _with("gstatus") + """SELECT p.fork_id, p.batch_no, p.n_clean, p.first_clean, p.last_clean, p.gate_sha, p.swept, s.status
FROM plan p JOIN gstatus s USING (fork_id, batch_no)"""

REVIEW_REPORT = _with("flags", "subjects") + """, first AS (SELECT fork_id, min(pos) AS pos FROM flags WHERE hit GROUP BY fork_id)
SELECT f.fork_id, 1 AS line_no,
  '*' || chr(9) || strftime(k.commit_ts + to_minutes(CAST(k.commit_tz_min AS BIGINT)), '%Y-%m-%dT%H:%M:%S')
    || ' ' || substr(f.sha, 1, 6) || ' ' || rpad(s.subj, 40, ' ') AS line
FROM first x JOIN flags f ON f.fork_id = x.fork_id AND f.pos = x.pos
JOIN c1 k ON k.repo_id = f.repo_id AND k.sha = f.sha
JOIN subjects s ON s.repo_id = f.repo_id AND s.sha = f.sha"""

MERGE_SUMMARY = _with("gstatus", "subjects") + """, b AS (
  SELECT p.*, o.fork_sha, o.repo_id, s.status FROM plan p JOIN ok o USING (fork_id) JOIN gstatus s USING (fork_id, batch_no)),
lines AS (
  SELECT fork_id, batch_no, 0 AS k, 'Automated merge (bulk) from: ' || chr(39) || substr(first_clean, 1, 6) || chr(39)
    || ' to: ' || chr(39) || substr(last_clean, 1, 6) || chr(39) || ' into ' || substr(fork_sha, 1, 6) AS line
    FROM b WHERE n_clean > 0
  UNION ALL SELECT fork_id, batch_no, 1, 'Automated merge (gate) from: ' || chr(39) || substr(gate_sha, 1, 6) || chr(39)
    || ' into ' || substr(fork_sha, 1, 6) FROM b WHERE gate_sha IS NOT NULL
  UNION ALL SELECT b.fork_id, b.batch_no, 2, ' - Info : '
    || strftime(k.author_ts + to_minutes(CAST(k.author_tz_min AS BIGINT)), '%Y-%m-%d %H:%M:%S')
    || ' / ' || k.author_name || ' / ' || coalesce(k.author_email, '')
    FROM b JOIN c1 k ON k.repo_id = b.repo_id AND k.sha = b.gate_sha
  UNION ALL SELECT b.fork_id, b.batch_no, 3, ' - Msg : ' || substr(s.subj, 1, 40)
    FROM b JOIN subjects s ON s.repo_id = b.repo_id AND s.sha = b.gate_sha
  UNION ALL SELECT fork_id, batch_no, 4, '!! ' || substr(coalesce(gate_sha, last_clean), 1, 6) || ' : ' || status FROM b)
SELECT fork_id, batch_no, CAST(row_number() OVER (PARTITION BY fork_id ORDER BY batch_no, k) AS INTEGER) AS line_no, line
FROM lines"""

FAILED_CHECK_REPORT = _with("gstatus") + """, l AS (
  SELECT DISTINCT ON (run_id, seq) run_id, seq, line FROM check_logs
  WHERE line IS NOT NULL AND line <> '' AND stream = 'stdout'
    AND run_id IN (SELECT run_id FROM check_runs WHERE exit_code IS NULL OR exit_code <> 0)),
n AS (SELECT run_id, line, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS line_no FROM l)
SELECT g.fork_id, g.gate_sha, g.run_id, CAST(n.line_no AS INTEGER) AS line_no,
  '[' || lpad(CAST(n.line_no AS VARCHAR), CAST(greatest(4, length(CAST(n.line_no AS VARCHAR))) AS INTEGER), '0') || ']: ' || n.line AS line
FROM gstatus g JOIN n ON n.run_id = g.run_id WHERE g.status = 'check_failed'"""

WRITE_FORK_REPORTS = _with("gstatus", "subjects", "changes", "watch") + """, first AS (
  SELECT fork_id, min(pos) AS first_pos FROM flags WHERE hit GROUP BY fork_id),
clean AS (
  SELECT f.* FROM flags f LEFT JOIN first x USING (fork_id) WHERE x.first_pos IS NULL OR f.pos < x.first_pos),
review AS (
  SELECT c.fork_id, c.pos, 0 AS part, -1 AS parent_idx, '' AS path,
    chr(9) || strftime(k.commit_ts + to_minutes(CAST(k.commit_tz_min AS BIGINT)), '%Y-%m-%dT%H:%M:%S')
      || ' ' || substr(c.sha, 1, 6) || ' ' || rpad(s.subj, 40, ' ') AS line
  FROM clean c JOIN c1 k ON k.repo_id = c.repo_id AND k.sha = c.sha
  JOIN subjects s ON s.repo_id = c.repo_id AND s.sha = c.sha
  UNION ALL
  SELECT c.fork_id, c.pos, 1, d.parent_idx, d.path,
    (CASE WHEN EXISTS (SELECT 1 FROM watch w WHERE w.fork_id = c.fork_id AND w.path = d.path) THEN '*' ELSE '' END)
      || chr(9) || chr(9) || d.path
  FROM clean c JOIN changes d ON d.repo_id = c.repo_id AND d.sha = c.sha),
b AS (
  SELECT p.*, o.fork_sha, o.repo_id, s.status FROM plan p JOIN ok o USING (fork_id) JOIN gstatus s USING (fork_id, batch_no)),
summary AS (
  SELECT fork_id, batch_no, 0 AS k, 'Automated merge (bulk) from: ' || chr(39) || substr(first_clean, 1, 6) || chr(39)
    || ' to: ' || chr(39) || substr(last_clean, 1, 6) || chr(39) || ' into ' || substr(fork_sha, 1, 6) AS line
    FROM b WHERE n_clean > 0
  UNION ALL SELECT fork_id, batch_no, 1, 'Automated merge (gate) from: ' || chr(39) || substr(gate_sha, 1, 6) || chr(39)
    || ' into ' || substr(fork_sha, 1, 6) FROM b WHERE gate_sha IS NOT NULL
  UNION ALL SELECT b.fork_id, b.batch_no, 2, ' - Info : '
    || strftime(k.author_ts + to_minutes(CAST(k.author_tz_min AS BIGINT)), '%Y-%m-%d %H:%M:%S')
    || ' / ' || k.author_name || ' / ' || coalesce(k.author_email, '')
    FROM b JOIN c1 k ON k.repo_id = b.repo_id AND k.sha = b.gate_sha
  UNION ALL SELECT b.fork_id, b.batch_no, 3, ' - Msg : ' || substr(s.subj, 1, 40)
    FROM b JOIN subjects s ON s.repo_id = b.repo_id AND s.sha = b.gate_sha
  UNION ALL SELECT fork_id, batch_no, 4, '!! ' || substr(coalesce(gate_sha, last_clean), 1, 6) || ' : ' || status FROM b),
all_lines AS (
  SELECT fork_id, 0 AS section, pos AS a, part AS b2, parent_idx AS c, path AS d, line FROM review
  UNION ALL SELECT fork_id, 1, batch_no, k, 0, '', line FROM summary)
SELECT fork_id, CAST(count(*) AS BIGINT) AS n_lines,
  arg_max(line, (section, a, b2, c, d)) AS last_line
FROM all_lines GROUP BY fork_id"""

COMMIT_INGEST_STREAM = """SELECT repo_id, sha, arg_min(commit_ts, seen_ts) AS commit_ts, arg_min(commit_tz_min, seen_ts) AS commit_tz_min,
  arg_min(author_name, seen_ts) AS author_name, arg_min_null(author_email, seen_ts) AS author_email,
  arg_min(message, seen_ts) AS message, min(seen_ts) AS first_seen_ts, CAST(count(*) AS BIGINT) AS n_seen
FROM commits GROUP BY repo_id, sha"""

DAILY_COMMIT_COUNTS_STREAM = """WITH f AS (
  SELECT repo_id, sha, arg_min(commit_ts, seen_ts) AS commit_ts, min(seen_ts) AS seen FROM commits GROUP BY repo_id, sha)
SELECT repo_id, CAST(commit_ts AS DATE) AS day,
  CAST(count(*) FILTER (WHERE seen <= CAST(CAST(commit_ts AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY) AS BIGINT) AS n_commits,
  CAST(count(*) FILTER (WHERE seen > CAST(CAST(commit_ts AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY) AS BIGINT) AS n_late
FROM f GROUP BY repo_id, CAST(commit_ts AS DATE)"""

CONFLICT_REPEAT_PATHS = _with("gpreview") + """SELECT fork_id, path, CAST(count(DISTINCT batch_no) AS BIGINT) AS n_gates,
  min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM gpreview WHERE outcome = 'conflict' GROUP BY fork_id, path HAVING count(DISTINCT batch_no) >= 2"""

FIRST_TAG_CONTAINING = _with("flags") + """, tags AS (
  SELECT DISTINCT t.repo_id, t.name, t.sha AS tip, c.commit_ts AS ts FROM refs t
  JOIN c1 c ON c.repo_id = t.repo_id AND c.sha = t.sha WHERE t.kind = 'tag'),
cand AS (
  SELECT f.fork_id, f.sha, g.name, g.tip,
    row_number() OVER (PARTITION BY f.fork_id, f.sha ORDER BY g.ts, g.tip, g.name) AS r
  FROM flags f JOIN tags g ON g.repo_id = f.repo_id
  JOIN anc a ON a.repo_id = g.repo_id AND a.tip = g.tip AND a.sha = f.sha
  WHERE f.hit)
SELECT f.fork_id, f.sha, c.name AS tag_name, c.tip AS tag_sha
FROM flags f LEFT JOIN cand c ON c.fork_id = f.fork_id AND c.sha = f.sha AND c.r = 1 WHERE f.hit"""

APPROX_HOT_PATHS = _with("changes") + """, n AS (SELECT repo_id, path, count(*) AS n FROM changes WHERE parent_idx = 0 GROUP BY repo_id, path),
t AS (SELECT repo_id, sum(n) AS total FROM n GROUP BY repo_id)
SELECT n.repo_id, n.path, CAST(n.n AS BIGINT) AS n_est FROM n JOIN t USING (repo_id) WHERE n.n > 0.01 * t.total"""

NEXT_REVIEW_REPORT = _with("flags", "subjects", "changes", "watch") + """, first AS (
  SELECT f.* FROM flags f JOIN (SELECT fork_id, min(pos) AS pos FROM flags WHERE hit GROUP BY fork_id) x USING (fork_id, pos)),
lines AS (
  SELECT c.fork_id, 0 AS part, -1 AS parent_idx, '' AS path,
    '*' || chr(9) || strftime(k.commit_ts + to_minutes(CAST(k.commit_tz_min AS BIGINT)), '%Y-%m-%dT%H:%M:%S')
      || ' ' || substr(c.sha, 1, 6) || ' ' || rpad(s.subj, 40, ' ') AS line
  FROM first c JOIN c1 k ON k.repo_id = c.repo_id AND k.sha = c.sha
  JOIN subjects s ON s.repo_id = c.repo_id AND s.sha = c.sha
  UNION ALL
  SELECT c.fork_id, 1, d.parent_idx, d.path,
    (CASE WHEN EXISTS (SELECT 1 FROM watch w WHERE w.fork_id = c.fork_id AND w.path = d.path) THEN '*' ELSE '' END)
      || chr(9) || chr(9) || d.path
  FROM first c JOIN changes d ON d.repo_id = c.repo_id AND d.sha = c.sha)
SELECT fork_id, CAST(row_number() OVER (PARTITION BY fork_id ORDER BY part, parent_idx, path) AS INTEGER) AS line_no, line
FROM lines"""

REF_UPDATE_STREAM_CLASSIFY = _with("c1", "edges").replace("WITH ", "WITH RECURSIVE ", 1) + """, u AS (
  SELECT update_id, arg_min(repo_id, received_ts) AS repo_id, arg_min(ref_name, received_ts) AS ref_name,
    arg_min_null(old_sha, received_ts) AS old_sha, arg_min(new_sha, received_ts) AS new_sha,
    arg_min(pushed_ts, received_ts) AS pushed_ts, min(received_ts) AS received_ts
  FROM ref_updates GROUP BY update_id),
seeds AS (SELECT DISTINCT u.repo_id, u.new_sha AS tip FROM u JOIN c1 c ON c.repo_id = u.repo_id AND c.sha = u.new_sha),
ua(repo_id, tip, sha) AS (
  SELECT repo_id, tip, tip FROM seeds
  UNION SELECT a.repo_id, a.tip, e.parent_sha FROM ua a JOIN edges e ON e.repo_id = a.repo_id AND e.sha = a.sha)
SELECT u.update_id, u.repo_id, u.ref_name,
  CASE WHEN u.old_sha IS NULL THEN 'created'
       WHEN NOT EXISTS (SELECT 1 FROM c1 c WHERE c.repo_id = u.repo_id AND c.sha = u.old_sha)
         OR NOT EXISTS (SELECT 1 FROM c1 c WHERE c.repo_id = u.repo_id AND c.sha = u.new_sha) THEN 'unknown'
       WHEN u.old_sha = u.new_sha THEN 'no_change'
       WHEN EXISTS (SELECT 1 FROM ua a WHERE a.repo_id = u.repo_id AND a.tip = u.new_sha AND a.sha = u.old_sha) THEN 'fast_forward'
       ELSE 'forced' END AS move,
  CAST(floor(epoch_us(u.received_ts - u.pushed_ts) / 1000000.0) AS BIGINT) AS delay_seconds
FROM u"""

# Branch refs moved to their last push, then the backlog as in COMMITS_BEHIND.
FORK_BEHIND_MONITOR_STREAM = (
    "WITH RECURSIVE last_push AS (SELECT repo_id, ref_name, new_sha, pushed_ts FROM (\n"
    "  SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name ORDER BY pushed_ts DESC, update_id DESC) AS r\n"
    "  FROM ref_updates) WHERE r = 1),\n"
    "refs2 AS (SELECT r.repo_id, r.kind, r.name,\n"
    "  CASE WHEN r.kind = 'branch' AND p.new_sha IS NOT NULL THEN p.new_sha ELSE r.sha END AS sha, r.updated_ts\n"
    "  FROM refs r LEFT JOIN last_push p ON r.kind = 'branch' AND p.repo_id = r.repo_id AND p.ref_name = r.name),\n"
    + _with("behind").replace("WITH RECURSIVE ", "", 1).replace("FROM refs", "FROM refs2")
    + """SELECT b.fork_id, b.n_behind, p.pushed_ts AS last_push_ts
FROM behind b JOIN forks f USING (fork_id)
LEFT JOIN last_push p ON p.repo_id = f.repo_id AND p.ref_name = coalesce(f.upstream_branch, 'master')"""
)

WATCH_LIST_HYGIENE = _with("ok", "watch") + """, tree AS (
  SELECT DISTINCT o.fork_id, t.path FROM ok o JOIN tree_entries t ON t.repo_id = o.repo_id AND t.sha = o.upstream_sha),
lines AS (SELECT w.fork_id, w.ord, w.path AS line FROM watch w JOIN ok USING (fork_id)),
x AS (
  SELECT l.*, regexp_replace(l.line, '^\\s+|\\s+$', '', 'g') AS trimmed,
    (SELECT min(t.path) FROM tree t WHERE t.fork_id = l.fork_id AND lower(t.path) = lower(l.line)) AS case_match,
    (SELECT min(l2.ord) FROM lines l2 WHERE l2.fork_id = l.fork_id AND l2.line = l.line) AS first_any
  FROM lines l WHERE NOT EXISTS (SELECT 1 FROM tree t WHERE t.fork_id = l.fork_id AND t.path = l.line)),
y AS (
  SELECT x.*, CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
       WHEN EXISTS (SELECT 1 FROM tree t WHERE t.fork_id = x.fork_id AND t.path = x.trimmed) THEN 'whitespace'
       WHEN case_match IS NOT NULL THEN 'case'
       WHEN first_any < ord THEN 'duplicate' ELSE 'unknown' END AS problem
  FROM x)
SELECT fork_id, ord, line, problem,
  CASE WHEN problem = 'whitespace' THEN trimmed WHEN problem = 'case' THEN case_match END AS suggestion
FROM y"""

# Queries with a plain SQL statement, by job name.
BY_JOB: dict[str, str] = {
    "resolve_fork_refs": RESOLVE_FORK_REFS,
    "ancestors_of_tips": ANCESTORS_OF_TIPS,
    "pending_commits": PENDING_COMMITS,
    "commits_behind": COMMITS_BEHIND,
    "commits_to_tag": COMMITS_TO_TAG,
    "ahead_behind": AHEAD_BEHIND,
    "pending_lookahead": PENDING_LOOKAHEAD,
    "oldest_pending_merge": OLDEST_PENDING_MERGE,
    "commits_after_merge": COMMITS_AFTER_MERGE,
    "orphan_parent_edges": ORPHAN_PARENT_EDGES,
    "root_commits": ROOT_COMMITS,
    "clock_skew_edges": CLOCK_SKEW_EDGES,
    "merge_commit_inventory": MERGE_COMMIT_INVENTORY,
    "commit_generation": COMMIT_GENERATION,
    "sha_prefix_collisions": SHA_PREFIX_COLLISIONS,
    "changed_paths": CHANGED_PATHS,
    "watch_list_load": WATCH_LIST_LOAD,
    "watched_changes": WATCHED_CHANGES,
    "flag_watched_commits": FLAG_WATCHED_COMMITS,
    "first_watched_commit": FIRST_WATCHED_COMMIT,
    "steps_through_first_hit": STEPS_THROUGH_FIRST_HIT,
    "clean_prefix": CLEAN_PREFIX,
    "merge_plan": MERGE_PLAN,
    "alert_path_hits": ALERT_PATH_HITS,
    "exact_renames": EXACT_RENAMES,
    "fork_divergence_summary": FORK_DIVERGENCE_SUMMARY,
    "fork_staleness": FORK_STALENESS,
    "watched_path_churn": WATCHED_PATH_CHURN,
    "latest_check_status": LATEST_CHECK_STATUS,
    "flaky_checks": FLAKY_CHECKS,
    "check_log_report": CHECK_LOG_REPORT,
    "classify_merge": CLASSIFY_MERGE,
    "merge_base": MERGE_BASE,
    "three_way_paths": THREE_WAY_PATHS,
    "conflict_policy": CONFLICT_POLICY,
    "merged_snapshot": MERGED_SNAPSHOT,
    "merge_status": MERGE_STATUS,
    "conflict_forecast": CONFLICT_FORECAST,
    "fork_upstream_diff": FORK_UPSTREAM_DIFF,
    "watched_file_drift": WATCHED_FILE_DRIFT,
    "repo_divergence_rollup": REPO_DIVERGENCE_ROLLUP,
    "check_coverage": CHECK_COVERAGE,
    "commit_log_lines": COMMIT_LOG_LINES,
    "history_load": HISTORY_LOAD,
    "check_status_stream": LATEST_CHECK_STATUS,
    "gate_check_latency": GATE_CHECK_LATENCY,
    "file_log_lines": FILE_LOG_LINES,
    "conflict_hotspots_top": CONFLICT_HOTSPOTS_TOP,
    "tag_catch_up_plan": TAG_CATCH_UP_PLAN,
    "next_step_after_merge": NEXT_STEP_AFTER_MERGE,
    "gate_merge_preview": GATE_MERGE_PREVIEW,
    "merge_progress": MERGE_PROGRESS,
    "catch_up_plan": CATCH_UP_PLAN,
    "review_report": REVIEW_REPORT,
    "merge_summary": MERGE_SUMMARY,
    "failed_check_report": FAILED_CHECK_REPORT,
    "write_fork_reports": WRITE_FORK_REPORTS,
    "commit_ingest_stream": COMMIT_INGEST_STREAM,
    "daily_commit_counts_stream": DAILY_COMMIT_COUNTS_STREAM,
    "conflict_repeat_paths": CONFLICT_REPEAT_PATHS,
    "first_tag_containing": FIRST_TAG_CONTAINING,
    "approx_hot_paths": APPROX_HOT_PATHS,
    "next_review_report": NEXT_REVIEW_REPORT,
    "ref_update_stream_classify": REF_UPDATE_STREAM_CLASSIFY,
    "fork_behind_monitor_stream": FORK_BEHIND_MONITOR_STREAM,
    "watch_list_hygiene": WATCH_LIST_HYGIENE,
}

"""Plain-Python versions of the jobs that SQL cannot state, for small tables.

Tables are loaded through DuckDB; everything else is loops and sets.
"""

from __future__ import annotations

import datetime as dt
import re

from forklens.plans import duckdb_sql
from tests.conftest import duck


class Tables:
    def __init__(self, folder: str):
        self.con = duck(folder)

    def q(self, sql: str) -> list[tuple]:
        return [tuple(r) for r in self.con.sql(sql).fetchall()]

    def commits(self) -> dict:
        """(repo_id, sha) -> (commit_ts, first seen_ts, n rows)."""
        out = {}
        for repo, sha, ts, seen in self.q("SELECT repo_id, sha, commit_ts, seen_ts FROM commits"):
            k = (repo, sha)
            if k not in out or seen < out[k][1]:
                out[k] = (ts, seen, out.get(k, (None, None, 0))[2] + 1)
            else:
                out[k] = (out[k][0], out[k][1], out[k][2] + 1)
        return out

    def parents(self, known) -> dict:
        """(repo_id, sha) -> set of exported parents."""
        out: dict = {}
        for repo, sha, p in self.q("SELECT DISTINCT repo_id, sha, parent_sha FROM commit_parents"):
            if (repo, sha) in known and (repo, p) in known:
                out.setdefault((repo, sha), set()).add((repo, p))
        return out


def ancestors(parents: dict, node) -> set:
    seen, stack = {node}, [node]
    while stack:
        for p in parents.get(stack.pop(), ()):
            if p not in seen:
                seen.add(p)
                stack.append(p)
    return seen


def reaches(parents, known, src, dst) -> bool:
    return src in known and dst in known and dst in ancestors(parents, src)


def watched_path_renames(t: Tables) -> set:
    pending = t.q(duckdb_sql._with("pending") + "SELECT fork_id, repo_id, pos, sha FROM pending")
    renames = t.q(duckdb_sql.EXACT_RENAMES.replace("SELECT d.repo_id", "SELECT d.repo_id", 1))
    by_commit: dict = {}
    for repo, sha, idx, old, new, _ in renames:
        if idx == 0:
            by_commit.setdefault((repo, sha), {})[old] = new
    lines = t.q(duckdb_sql.WATCH_LIST_LOAD + " WHERE kind = 'watch'")
    watched: dict = {}
    for fork, _, _, path in lines:
        watched.setdefault(fork, set()).add(path)
    order: dict = {}
    for fork, repo, pos, sha in pending:
        order.setdefault(fork, []).append((pos, repo, sha))
    out = set()
    for fork, paths in watched.items():
        for w in paths:
            cur, n, last = w, 0, None
            for _, repo, sha in sorted(order.get(fork, [])):
                moved = by_commit.get((repo, sha), {})
                if cur in moved:
                    cur, n, last = moved[cur], n + 1, sha
            if n:
                out.add((fork, w, cur, n, last))
    return out


def first_tag_containing(t: Tables) -> set:
    commits = t.commits()
    parents = t.parents(commits)
    hits = t.q(duckdb_sql._with("flags") + "SELECT fork_id, repo_id, sha FROM flags WHERE hit")
    tags = t.q("SELECT DISTINCT repo_id, name, sha FROM refs WHERE kind = 'tag'")
    anc = {}
    for repo, name, tip in tags:
        if (repo, tip) in commits:
            anc[(repo, tip)] = ancestors(parents, (repo, tip))
    out = set()
    for fork, repo, sha in hits:
        best = None
        for trepo, name, tip in tags:
            if trepo == repo and (repo, tip) in anc and (repo, sha) in anc[(repo, tip)]:
                key = (commits[(repo, tip)][0], tip, name)
                best = key if best is None or key < best else best
        out.add((fork, sha, best[2] if best else None, best[1] if best else None))
    return out


def watch_list_hygiene(t: Tables) -> set:
    ok = t.q(duckdb_sql._with("ok") + "SELECT fork_id, repo_id, upstream_sha FROM ok")
    lines = t.q(duckdb_sql.WATCH_LIST_LOAD + " WHERE kind = 'watch'")
    tree: dict = {}
    for repo, sha, path in t.q("SELECT DISTINCT repo_id, sha, path FROM tree_entries"):
        tree.setdefault((repo, sha), set()).add(path)
    by_fork: dict = {}
    for fork, _, ord_, path in lines:
        by_fork.setdefault(fork, []).append((ord_, path))
    out = set()
    for fork, repo, up in ok:
        paths = tree.get((repo, up), set())
        seen: set = set()
        for ord_, line in sorted(by_fork.get(fork, [])):
            if line not in paths:
                if line.strip() == "":
                    p, s = "blank", None
                elif line.strip() in paths:
                    p, s = "whitespace", line.strip()
                elif any(x.lower() == line.lower() for x in paths):
                    p, s = "case", min(x for x in paths if x.lower() == line.lower())
                elif line in seen:
                    p, s = "duplicate", None
                else:
                    p, s = "unknown", None
                out.add((fork, ord_, line, p, s))
            seen.add(line)
    return out


def advance(t: Tables, t0: dt.datetime, t1: dt.datetime) -> set:
    commits = {k: v for k, v in t.commits().items() if v[1] <= t1}
    parents = t.parents(commits)
    first: dict = {}
    for uid, repo, ref, new, pushed, received in t.q(
        "SELECT update_id, repo_id, ref_name, new_sha, pushed_ts, received_ts FROM ref_updates"
    ):
        if uid not in first or received < first[uid][4]:
            first[uid] = (repo, ref, new, pushed, received)
    branches: dict = {}
    for uid, (repo, ref, new, pushed, received) in first.items():
        if received <= t1:
            branches.setdefault((repo, ref), []).append((pushed, uid, new, received))
    out = set()
    for (repo, ref), ups in branches.items():
        ups.sort()
        before = [u for u in ups if u[3] <= t0]
        cur = before[-1][2] if before else None
        moved = refused = 0
        for pushed, uid, new, received in ups:
            if received <= t0:
                continue
            if cur is None or new == cur or reaches(parents, commits, (repo, new), (repo, cur)):
                cur, moved = new, moved + 1
            else:
                refused += 1
        out.add((repo, ref, cur, moved, refused))
    return out


def catch_up_replay(t: Tables, suite: str) -> tuple[set, dict]:
    """Merges tried, and each fork's final tree, by merging one commit after the other."""
    commits = t.commits()
    parents = t.parents(commits)
    trees: dict = {}
    for repo, sha, path, blob in t.q("SELECT repo_id, sha, path, blob_id FROM tree_entries"):
        trees.setdefault((repo, sha), {})[path] = blob
    latest: dict = {}
    for fork, sha, run, code in t.q(f"SELECT fork_id, sha, run_id, exit_code FROM check_runs WHERE suite = '{suite}'"):
        latest[fork, sha] = max(latest.get((fork, sha), (run, code)), (run, code), key=lambda r: r[0])
    backlog: dict = {}
    for fork, repo, pos, sha, hit in t.q(duckdb_sql._with("flags") + "SELECT fork_id, repo_id, pos, sha, hit FROM flags"):
        backlog.setdefault(fork, []).append((pos, (repo, sha), hit))
    out, ends = set(), {}
    for fork, repo, tip in t.q(duckdb_sql._with("ok") + "SELECT fork_id, repo_id, fork_sha FROM ok"):
        tree = dict(trees.get((repo, tip), {}))
        held = ancestors(parents, (repo, tip)) if (repo, tip) in commits else set()
        step, going = 0, True

        def merge(node, kind):
            nonlocal step, going, held, tree
            reached = ancestors(parents, node)
            common = reached & held
            tops = common - {p for c in common for p in parents.get(c, ())}
            base = trees.get(max(tops, key=lambda n: (commits[n][0], n[1])), {}) if tops else {}
            theirs = trees.get(node, {})
            conflicts, merged = 0, {}
            for path in {*tree, *base, *theirs}:
                b, o, th = base.get(path), tree.get(path), theirs.get(path)
                conflicts += o != th and b != th and b != o
                merged[path] = o if o == th or b == th else th
            status = "accepted"
            if kind == "gate":
                run = latest.get((fork, node[1]))
                status = "conflict" if conflicts else "unchecked" if run is None else "accepted" if run[1] == 0 else "check_failed"
            step += 1
            out.add((fork, step, kind, node[1], len(reached - held), conflicts, status))
            if status == "accepted":
                held, tree = held | reached, {p: b for p, b in merged.items() if b is not None}
            going = status == "accepted"

        while going:
            rest = sorted(r for r in backlog.get(fork, []) if r[1] not in held)
            if not rest:
                break
            gate = next((i for i, r in enumerate(rest) if r[2]), len(rest))
            if gate:
                merge(rest[gate - 1][1], "bulk")
            if gate < len(rest) and rest[gate][1] not in held:
                merge(rest[gate][1], "gate")
        ends[fork] = tree
    return out, ends


def check_failure_suspects(t: Tables) -> set:
    commits = t.commits()
    parents = t.parents(commits)
    results: dict = {}
    for fork, sha, suite, run, code in t.q("SELECT fork_id, sha, suite, run_id, exit_code FROM check_runs"):
        results[fork, suite, sha] = max(results.get((fork, suite, sha), (run, code)), (run, code), key=lambda r: r[0])
    backlog: dict = {}
    for fork, repo, pos, sha in t.q(duckdb_sql._with("pending") + "SELECT fork_id, repo_id, pos, sha FROM pending"):
        backlog.setdefault(fork, {})[repo, sha] = pos
    out = set()
    for (fork, suite, sha), (_, code) in results.items():
        node = next((n for n in backlog.get(fork, {}) if n[1] == sha), None)
        if code == 0 or node is None:
            continue
        reached = ancestors(parents, node)
        cleared = set()
        for p in reached:
            if results.get((fork, suite, p[1]), (0, 1))[1] == 0:
                cleared |= ancestors(parents, p)
        # What the fork holds is not pending.
        out |= {(fork, suite, sha, s[1], backlog[fork][s]) for s in reached - cleared if s in backlog[fork]}
    return out


def backlog_history(t: Tables) -> set:
    commits = t.commits()
    parents = t.parents(commits)
    first: dict = {}
    for uid, *u, received in t.q("SELECT update_id, repo_id, ref_name, old_sha, new_sha, pushed_ts, received_ts FROM ref_updates"):
        if uid not in first or received < first[uid][1]:
            first[uid] = (u, received)
    pushes: dict = {}
    for uid, ((repo, ref, old, new, pushed), _) in first.items():
        pushes.setdefault((repo, ref), []).append((pushed, uid, old, new))
    last: dict = {}
    for (repo, _), moves in pushes.items():
        last[repo] = max(last.get(repo, dt.datetime.min), max(moves)[0])
    anc: dict = {}

    def held(repo, sha):
        if (repo, sha) not in anc:
            anc[repo, sha] = ancestors(parents, (repo, sha))
        return anc[repo, sha]

    out = set()
    forks = t.q(duckdb_sql._with("ok") + """SELECT o.fork_id, o.repo_id, fork_sha, upstream_sha, f.fork_branch,
        coalesce(f.upstream_branch, 'master'), f.created_ts FROM ok o JOIN forks f USING (fork_id)""")
    for fork, repo, own, up, own_name, up_name, created in forks:
        month = created.date().replace(day=1)
        while repo in last and month <= last[repo].date():
            after = (month + dt.timedelta(days=32)).replace(day=1)
            tips = []
            for name, now in ((own_name, own), (up_name, up)):
                moves = sorted(pushes.get((repo, name), []), key=lambda m: m[:2])
                done = [m for m in moves if m[0].date() < after]
                tips.append(done[-1][3] if done else moves[0][2] if moves else now)
            if all((repo, tip) in commits for tip in tips):
                a, b = (held(repo, tip) for tip in tips)
                out.add((fork, month, len(b - a), len(a - b)))
            else:
                out.add((fork, month, None, None))
            month = after
    return out


def check_failure_signatures(t: Tables) -> set:
    runs = {r[0]: r[1:] for r in t.q("SELECT run_id, repo_id, suite, exit_code, fork_id FROM check_runs JOIN forks USING (fork_id)")}
    printed: dict = {}
    for run, line in t.q("SELECT run_id, line FROM check_logs"):
        if line and run in runs:
            printed.setdefault((*runs[run][:2], re.sub("[0-9]+", "#", line)), set()).add(run)
    return {
        (*key, len(found), len({runs[r][3] for r in found}), max(found))
        for key, found in printed.items() if all(runs[r][2] != 0 for r in found)
    }


class Sides:
    """Trees, ancestor sets and the commits on either side of each fork."""

    def __init__(self, t: Tables):
        self.commits = t.commits()
        self.parents = t.parents(self.commits)
        self.trees: dict = {}
        for repo, sha, path, blob in t.q("SELECT repo_id, sha, path, blob_id FROM tree_entries"):
            self.trees.setdefault((repo, sha), {})[path] = blob
        self.of_index = {(r, s, i): p for r, s, i, p in t.q("SELECT DISTINCT repo_id, sha, parent_idx, parent_sha FROM commit_parents")}
        self.forks = {}
        for fork, repo, own, up in t.q(duckdb_sql._with("ok") + "SELECT fork_id, repo_id, fork_sha, upstream_sha FROM ok"):
            a, b = (ancestors(self.parents, (repo, s)) & self.commits.keys() for s in (own, up))
            self.forks[fork] = (repo, a - b, b - a, b)

    def first_changes(self, node) -> set:
        parent = (node[0], self.of_index.get((*node, 0)))
        if parent not in self.commits:
            return set()
        old, new = self.trees.get(parent, {}), self.trees.get(node, {})
        return {(p, new.get(p)) for p in {*old, *new} if old.get(p) != new.get(p)}


def backported_commits(t: Tables) -> set:
    s, out = Sides(t), set()
    for fork, (_, own, pending, _) in s.forks.items():
        made: dict = {}
        for node in sorted(own, key=lambda n: (s.commits[n][0], n[1])):
            made |= dict.fromkeys(s.first_changes(node), node)
        for node in pending:
            wanted = s.first_changes(node)
            taken = [made[c] for c in wanted if c in made]
            if taken:
                out.add((fork, node[1], len(wanted), len(taken), max(taken, key=lambda n: (s.commits[n][0], n[1]))[1]))
    return out


def merge_policy_backtest(t: Tables) -> set:
    s, out = Sides(t), set()
    watched = {(fork, path) for fork, _, _, path in t.q(duckdb_sql.WATCH_LIST_LOAD + " WHERE kind = 'watch'")}
    keep = set(t.q("SELECT fork_id, path FROM path_rules WHERE rule = 'keep_ours'"))
    for fork, (repo, own, _, upstream) in s.forks.items():
        for node in own:
            ps = {i: p for (r, c, i), p in s.of_index.items() if (r, c) == node}
            if set(ps) != {0, 1} or (repo, ps[0]) not in s.commits or (repo, ps[1]) not in upstream:
                continue
            ours, theirs = (repo, ps[0]), (repo, ps[1])
            common = ancestors(s.parents, ours) & ancestors(s.parents, theirs)
            tops = common - {p for c in common for p in s.parents.get(c, ())}
            base = s.trees.get(max(tops, key=lambda n: (s.commits[n][0], n[1])), {}) if tops else {}
            o, th, kept = (s.trees.get(n, {}) for n in (ours, theirs, node))
            for p in {*o, *th, *base}:
                x, y, b = o.get(p), th.get(p), base.get(p)
                if x != y and b != y and b != x:
                    kind = "add_add" if b is None else "delete_modify" if x is None else "modify_delete" if y is None else "modify_modify"
                    policy = "ours" if (fork, p) in keep else "manual" if (fork, p) in watched else "theirs"
                    actual = "ours" if kept.get(p) == x else "theirs" if kept.get(p) == y else "other"
                    out.add((fork, node[1], p, kind, policy, actual))
    return out


def three_way(s: Sides, repo: int, ours: str, theirs: str):
    """(path, base, ours, theirs blob) of every path in one of the three trees."""
    ours, theirs = (repo, ours), (repo, theirs)
    common = ancestors(s.parents, ours) & ancestors(s.parents, theirs) & s.commits.keys()
    tops = common - {p for c in common for p in s.parents.get(c, ())}
    base = s.trees.get(max(tops, key=lambda n: (s.commits[n][0], n[1])), {}) if tops else {}
    o, t = s.trees.get(ours, {}), s.trees.get(theirs, {})
    return [(p, base.get(p), o.get(p), t.get(p)) for p in {*base, *o, *t}]


def clashes(b, o, t) -> bool:
    return o != t and b != t and b != o


def _policy(t: Tables):
    watched = {(fork, path) for fork, _, _, path in t.q(duckdb_sql.WATCH_LIST_LOAD + " WHERE kind = 'watch'")}
    keep = set(t.q("SELECT fork_id, path FROM path_rules WHERE rule = 'keep_ours'"))
    return watched, lambda key: "ours" if key in keep else "manual" if key in watched else "theirs"


def _tips(t: Tables) -> list:
    return t.q(duckdb_sql._with("ok") + "SELECT fork_id, repo_id, fork_sha, upstream_sha FROM ok")


def all_changes(s: Sides, node) -> list[set]:
    """Paths changed against each exported parent edge."""
    found = []
    for (repo, sha, _), p in s.of_index.items():
        if (repo, sha) == node and (repo, p) in s.commits:
            old, new = s.trees.get((repo, p), {}), s.trees.get(node, {})
            found.append({x for x in {*old, *new} if old.get(x) != new.get(x)})
    return found


def unwatched_fork_edits(t: Tables) -> set:
    s, out = Sides(t), set()
    watched, policy = _policy(t)
    for fork, repo, own, up in _tips(t):
        touched = [set().union(*all_changes(s, n)) for n in s.forks[fork][2]]
        for p, b, o, th in three_way(s, repo, own, up):
            if o != b and (fork, p) not in watched:
                edit = "added" if b is None else "deleted" if o is None else "modified"
                out.add((fork, p, edit, sum(p in c for c in touched), clashes(b, o, th) and policy((fork, p)) == "theirs"))
    return out


def conflict_origins(t: Tables) -> set:
    s, out = Sides(t), set()
    authors = {(r, c): a for r, c, a in t.q("SELECT repo_id, sha, arg_min(author_name, seen_ts) FROM commits GROUP BY ALL")}
    changes: dict = {}
    for fork, repo, own, up in _tips(t):
        clash = [(p, o, th) for p, b, o, th in three_way(s, repo, own, up) if clashes(b, o, th)]
        for p, o, th in clash:
            row = [fork, p]
            for nodes, blob in ((s.forks[fork][1], o), (s.forks[fork][2], th)):
                made = []
                for n in nodes:
                    if n not in changes:
                        changes[n] = all_changes(s, n)
                    tree = s.trees.get(n, {})
                    if tree.get(p) == blob and (all(p in c for c in changes[n]) if changes[n] else p in tree):
                        made.append((s.commits[n][0], n[1], n))
                row += [max(made)[1], authors[max(made)[2]]] if made else [None, None]
            out.add(tuple(row))
    return out


def release_options(t: Tables) -> set:
    s, out = Sides(t), set()
    _, policy = _policy(t)
    hits = set(t.q(duckdb_sql._with("flags") + "SELECT fork_id, sha FROM flags WHERE hit"))
    tags = t.q("SELECT DISTINCT repo_id, name, sha FROM refs WHERE kind = 'tag'")
    for fork, repo, own, _ in _tips(t):
        for trepo, name, sha in tags:
            if trepo == repo and (repo, sha) in s.forks[fork][2]:
                taken = ancestors(s.parents, (repo, sha)) & s.forks[fork][2]
                clash = [p for p, b, o, th in three_way(s, repo, own, sha) if clashes(b, o, th)]
                manual = sum(policy((fork, p)) == "manual" for p in clash)
                out.add((fork, name, sha, len(taken), sum((fork, n[1]) in hits for n in taken), len(clash), manual))
    return out


def next_bisect_checks(t: Tables) -> set:
    commits = t.commits()
    parents = t.parents(commits)
    repos = dict(t.q("SELECT fork_id, repo_id FROM forks"))
    suspects: dict = {}
    for fork, suite, failed, sha, pos in check_failure_suspects(t):
        suspects.setdefault((fork, suite, failed), {})[repos[fork], sha] = pos
    out = set()
    for (fork, suite, failed), found in suspects.items():
        if any((fork, suite, n[1]) in suspects for n in found if n[1] != failed):
            continue
        options = []
        for n, pos in found.items():
            reached = len(ancestors(parents, n) & found.keys())
            if n[1] != failed:
                options.append((max(reached, len(found) - reached), pos, n[1]))
        out.add((fork, suite, failed, len(found), min(options)[2] if options else None, min(options)[0] if options else 1))
    return out


def fork_catch_up_forecast(t: Tables) -> dict:
    s, out = Sides(t), {}
    created = dict(t.q("SELECT fork_id, created_ts FROM forks"))
    plan = t.q(duckdb_sql.MERGE_PLAN)
    for fork, repo, own, up in _tips(t):
        batches = [r for r in plan if r[0] == fork]
        gates = sum(r[5] is not None for r in batches)
        upstream = s.forks[fork][3]
        merged = {c for (r, c, i), p in s.of_index.items() if i > 0 and (r, c) in s.forks[fork][1] and (r, p) in upstream}
        times = [s.commits[repo, tip][0] for tip in (own, up) if (repo, tip) in s.commits]
        days = (max(times) - created[fork]) / dt.timedelta(days=1) if times else 0
        pace = days / len(merged) if merged and days > 0 else None
        left = 0.0 if not batches else None if pace is None else len(batches) * pace
        out[fork] = (len(batches), gates, len(merged), pace, left)
    return out

"""Parse uploaded watch and ignore list files into ordered path rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def latest_lists(path_lists: DataFrame) -> DataFrame:
    """The newest upload per (fork_id, kind), by (uploaded_ts, list_id)."""
    newest = F.max_by(F.struct("list_id", "body"), F.struct("uploaded_ts", "list_id"))
    return (
        path_lists.groupBy("fork_id", "kind")
        .agg(newest.alias("n"))
        .select("fork_id", "kind", "n.list_id", "n.body")
    )


def parse_path_lists(path_lists: DataFrame) -> DataFrame:
    """(fork_id, kind, ord, path): one row per line of the newest list file.

    One leading byte-order mark is removed; lines split at CRLF, CR or LF;
    the empty piece after a final line break is dropped.  Lines are kept
    verbatim: no trimming, case folding or comment handling.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    trimmed = F.regexp_replace(body, r"(\r\n|\r|\n)\z", "")
    lists = latest_lists(path_lists).select("fork_id", "kind", body.alias("b"), trimmed.alias("t"))
    return (
        lists.filter(F.length("b") > 0)
        .select("fork_id", "kind", F.posexplode(F.split("t", LINE_BREAK, -1)).alias("ord", "path"))
        .select("fork_id", "kind", F.col("ord").cast("int").alias("ord"), "path")
    )


def watch_lists(parsed: DataFrame) -> DataFrame:
    """(fork_id, ord, path) of the watch lists."""
    return parsed.filter(F.col("kind") == "watch").select("fork_id", "ord", "path")


def write_path_table(parsed: DataFrame, out_dir: str) -> None:
    """Write the parsed path table into ``out_dir``, a new folder."""
    parsed.write.parquet(out_dir)

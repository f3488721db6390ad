"""Jobs see tables as they are now, and written results outlive the session."""

import os

from forklens.plans import jobs
from forklens.sources.reports import output_dir


def test_a_new_file_is_seen_in_the_same_session(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in os.listdir(sf001):
        if name != "commits.parquet":
            os.symlink(f"{sf001}/{name}", f"{folder}/{name}")
    commits = spark.read.parquet(f"{sf001}/commits.parquet")
    early = commits.where("pmod(hash(sha), 2) = 0")
    early.write.parquet(f"{folder}/commits.parquet")
    before = jobs.pending_commits(spark, folder).count()
    commits.where("pmod(hash(sha), 2) = 1").write.mode("append").parquet(f"{folder}/commits.parquet")
    after = jobs.pending_commits(spark, folder).count()
    assert before < after == jobs.pending_commits(spark, sf001).count()


def test_default_output_folder_has_no_part_of_the_session(spark):
    base = spark.conf.get("spark.forklens.output.dir")
    spark.conf.unset("spark.forklens.output.dir")
    try:
        assert output_dir(spark, "job", data_dir="x").startswith(f"{spark.conf.get('spark.checkpoint.dir')}/outputs/job/")
    finally:
        spark.conf.set("spark.forklens.output.dir", base)

"""The command line lists every batch job and runs one into an output folder."""

from streamtally import cli
from streamtally.plans import counting


def test_run_writes_result(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/cli/counts"
    assert cli.main(["run", "login_window_counts", "--data", odd_dir, "--out", out]) == 0
    back = spark.read.parquet(out)
    expected = counting.login_window_counts(spark, odd_dir)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_services_run_by_command(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/login_csv_topic.parquet")
    feed.write.parquet(f"{tmp_path}/feed")
    for command, source, out in (("publish", "feed", "logins"), ("count", "logins", "counts"), ("read", "counts", "lines")):
        folders = ["--source", f"{tmp_path}/{source}", "--out", f"{tmp_path}/{out}", "--checkpoint", f"{tmp_path}/{command}"]
        assert cli.main([command, *folders, "--once"]) == 0
    lines = spark.read.option("recursiveFileLookup", "true").text(f"{tmp_path}/lines")
    assert lines.where("value like 'MESSAGE=>%LoginCount%'").count() > 0

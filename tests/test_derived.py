"""Tables kept for each state of their input."""

from pyspark.sql import functions as F

from patchlens.plans import jobs
from patchlens.plans.checkpoints import fresh_dir
from patchlens.plans.derived import content_key, derived
from patchlens.plans.store import BatchTable


def test_the_key_tells_rows_apart_but_not_their_order(spark):
    def key(*rows):
        return content_key(spark.createDataFrame(rows, "a string, b string"))
    assert key(("x", "y"), ("z", None)) == key(("z", None), ("x", "y"))
    assert len({key(), key(("x", None)), key((None, "x")), key(("x", None), ("x", None)), key(("", "x"))}) == 5

    def nested(*paths):
        return content_key(spark.createDataFrame([(list(paths),)], "files array<string>"))
    assert len({nested("a", None), nested(None, "a"), nested("a"), nested("a", "")}) == 4


def test_a_table_is_built_once_for_each_state_and_again_after_a_stop(spark, monkeypatch):
    root, built = fresh_dir(spark, "derived"), []

    def double(df):
        built.append(1)
        return df.select((F.col("id") * 2).alias("twice"))

    def run(n):
        return sorted(r["twice"] for r in derived(root, "doubled", spark.range(n), double).collect())
    with monkeypatch.context() as m:
        m.setattr(BatchTable, "commit", lambda *a: 1 / 0)
        try:
            run(3)
        except ZeroDivisionError:
            pass
    assert run(3) == run(3) == [0, 2, 4] and len(built) == 2
    assert run(4) == [0, 2, 4, 6] and run(3) == [0, 2, 4] and len(built) == 3


def test_stores_can_share_what_an_export_says(spark, monkeypatch):
    day, read = "2024-05-03 11:48:53 +0530", []
    export = spark.createDataFrame([("a" * 40, day, day, "net: fix it", "net: fix it", ["net/a.c"])] * 2,
                                   "hash string, author_date string, commit_date string, subject string, message string, files array<string>"
                                   ).withColumn("parents", F.array().cast("array<string>"))
    log = spark.createDataFrame([("6.1.y", 1, f"6.1.2 {'a' * 40} net: fix it")], "branch string, line_no long, line string")
    tree = spark.createDataFrame([("net/Makefile", "obj-$(CONFIG_A) += a.o"), ("net/a.c", None)], "path string, content string")
    config = spark.createDataFrame([("config-6.1.1", 1, "CONFIG_A=y")], "config_name string, line_no long, line string")
    facts = jobs.commit_facts
    monkeypatch.setattr(jobs, "commit_facts", lambda *a: read.append(1) or facts(*a))
    kept, roots = fresh_dir(spark, "kept"), [fresh_dir(spark, "store") for _ in range(2)]
    assert [jobs.enrich_release_commits(spark, r, log, export, tree, config, kept=kept).added for r in roots] == [1, 1]
    rows = [jobs.commit_store(spark, r).read().collect() for r in roots]
    assert rows[0] == rows[1] and rows[0][0]["applicability"] == "y-applicable" and len(read) == 1

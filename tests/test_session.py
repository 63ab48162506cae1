"""Session helpers: shared checkpoint storage, staging, shipping the package to workers."""

from lodestar.session import checkpoint_dir, path_exists, stage, work_dir


def test_checkpoint_dir_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        assert configured.rstrip("/").split(":")[-1] in folder


def test_reliable_staging_cuts_the_lineage(spark):
    df = spark.range(0, 1000).selectExpr("id % 7 AS k").groupBy("k").count()
    staged = stage(df, reliable=True)
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert sorted(r["count"] for r in staged.collect()) == sorted(r["count"] for r in df.collect())


def test_work_dirs_are_fresh_and_under_shared_storage(spark):
    a, b = work_dir(spark), work_dir(spark)
    assert a != b
    assert not path_exists(spark, a)
    assert a.startswith(checkpoint_dir(spark).rstrip("/")) or spark.conf.get("lodestar.work.dir", None)

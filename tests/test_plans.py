"""Plan properties: pushdown, pruning, no Python UDFs, bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.plans import cohorts, diagnostics, etl, hypotheses, profile
from postlens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_study_filters_reach_the_scan(spark, sf001):
    plan = plan_text(etl.extract_posts(read_table(spark, sf001, "submissions")))
    assert "PushedFilters: [IsNotNull(year), In(subreddit, [AskReddit,Jokes,Showerthoughts]), EqualTo(year,2019)]" in plan


def test_cleaning_reads_only_needed_columns(spark, sf001):
    plan = plan_text(etl.clean_posts(etl.extract_posts(read_table(spark, sf001, "submissions"))))
    assert "ReadSchema: struct<archived:boolean,author:string,created_utc:string" in plan
    assert "media" not in plan and "permalink" not in plan


def test_no_python_udfs_in_any_plan(spark, sf001):
    frames = [
        etl.featurize_posts(etl.clean_posts(etl.extract_posts(read_table(spark, sf001, "submissions")))),
        profile.run_feature_describe(spark, sf001),
        profile.run_scatter_densities(spark, sf001),
        cohorts.run_remove_common_authors(spark, sf001),
        hypotheses.run_post_frequency_test(spark, sf001),
        diagnostics.run_residual_diagnostics(spark, sf001),
    ]
    for df in frames:
        plan = plan_text(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan


def test_histograms_do_not_shuffle_rows(spark, sf001):
    """Rows are binned where read; only per-bin counts cross the network."""
    df = profile.run_score_comment_histograms(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan


def test_hot_key_rows_are_scattered(spark):
    """With one key holding 40% of the rows, no task of the join gets it whole."""
    from pyspark.sql import functions as F

    from postlens.operators.keyed import attach_key_counts

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(200_000).select(
            F.when(F.col("id") % 10 < 4, F.lit("[deleted]"))
            .otherwise(F.concat(F.lit("u"), (F.col("id") % 5000).cast("string")))
            .alias("author"),
            "id",
        )
        counts = rows.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
        joined = attach_key_counts(rows, counts, ["author"], "n", hot_threshold=1000)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert sum(sizes) == 200_000
        assert max(sizes) < 80_000 / 4
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_extract_reads_the_folders_of_its_year_alone(spark, sf001, scratch):
    path = f"{scratch}/months"
    etl.store_by_month(etl.dump_records(spark.read.parquet(f"{sf001}/dump_lines.parquet")), path)
    subset = etl.extract_posts(etl.read_months(spark, path))
    files = {f.rsplit("year=", 1)[1][:4] for f in subset.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert files == {"2019"}
    scan = next(line for line in subset._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "2019" in scan[scan.index("PartitionFilters") : scan.index("PushedFilters")]

"""Plan shapes that keep the jobs cheap at scale: one shuffle for ingest and augmentation, no
Python in built-in operators, no parse copied into later filters, pre-aggregation before shuffles."""

import re

import pytest

from seqlens.plans import samples


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_does_not_copy_the_parse(spark, small_dir):
    plan = physical(samples.ok_samples(spark, small_dir))
    # The body is split in one projection (a guarded drop of the final empty line reads it three times).
    assert len(re.findall(r"split\(body", plan)) <= 4


def test_perturbation_chain_is_one_shuffle_without_python(spark, small_dir):
    plan = physical(samples.perturb_chain(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_rank_only_ordered_scan_shuffles_rows_once(spark, monkeypatch):
    from pyspark.sql import functions as F

    from seqlens.operators import ranking

    seen = []
    real_pin = ranking.pin

    def capture(df):
        seen.append(physical(df))
        return real_pin(df)

    monkeypatch.setattr(ranking, "pin", capture)
    df = spark.range(500).withColumn("g", F.col("id") % 3)
    ranking.ordered_scan(df, ["g"], [F.col("id").desc()], num_blocks=4).collect()
    ranked_rows = seen[0]
    assert ranked_rows.count("Exchange") == 1 and "rangepartitioning" in ranked_rows
    assert "Window" not in ranked_rows

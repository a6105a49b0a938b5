"""Plan checks: the fact-table jobs run no Python and never move their rows
into a single partition; filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from genowatch.operators import search as S
from genowatch.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "filtered calls": lambda wh: wh.vcf,
    "wide calls": lambda wh: wh.vcf_all,
    "sparse coverage": lambda wh: wh.cov,
    "lineage": lambda wh: wh.lineage,
    "lineage share": lambda wh: wh.lineage_share,
    "weekly lineages": lambda wh: wh.variants_weekly,
    "covered search": lambda wh: wh.search_covered(),
    "search timeline": lambda wh: wh.search_timeline(),
    "stored searches": lambda wh: S.run_mutation_search(wh.table("mutation_searches"), wh.aa, wh.low_codons),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition(spark, data_dir, name):
    plan = _plan(JOBS[name](Warehouse(spark, f"{data_dir}/sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    plan = _plan(wh.table("vcf_lines").where("member LIKE 'vcf/%'").select("line"))
    assert "ReadSchema: struct<member:string,line:string>" in plan
    assert "PushedFilters: [IsNotNull(member), StringStartsWith(member,vcf/)]" in plan


def test_raw_lines_stay_out_of_the_shuffle_of_large_joins(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Warehouse(spark, f"{data_dir}/sf0.001").vcf_all._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [i for i, text in enumerate(plan.splitlines()) if "Join Inner" in text]
    assert joins
    # What the join reads first is the parsed records, without line or INFO text.
    side = plan.splitlines()[joins[0] + 1]
    assert "Project" in side and "AS ann#" in side and "AS info#" not in side

"""Physical plans: predicate pushdown, column pruning, and no Python UDFs or Cartesian joins."""

import re

import pytest

from tickloom.plans.registry import all_queries


@pytest.fixture
def plan(spark, regular_dir, capsys):
    def explain_query(name: str) -> str:
        all_queries()[name](spark, regular_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "trading_metrics_top5",
        "unified_openings",
        "mt5_opposite_pairs",
        "cross_rates",
        "polling_gaps",
    ],
)
def test_plan_requires_no_broadcast_cartesian_join_or_python_udf(plan, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall("Broadcast|Cartesian|EvalPython|InPandas", plan(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("mt5_position_periods")
    assert "In(entry, [0,1])" in plan_text and "StringStartsWith(type,1)" in plan_text
    assert (
        "struct<positionid:bigint,login:bigint,time:timestamp_ntz,entry:int>"
        in plan_text
    )


def test_pair_counting_uses_only_anti_joins(plan):
    assert set(re.findall(r"Join type: (\w+)", plan("trading_metrics_top5"))) == {
        "LeftAnti"
    }


def test_each_body_is_parsed_once(plan):
    assert plan("pending_hourly_quotes").count("parseJson") == 1


def test_top_ten_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("busiest_buckets"))

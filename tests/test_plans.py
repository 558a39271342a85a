"""Test the physical plan properties that jobs rely on to scale to large inputs."""

import inspect
import re

import pytest

from seasonloom.jobs import discover_jobs
from seasonloom.operators import neighbours
from seasonloom.sources.tables import DataFolder
from tests.helpers import get_final_plan

JOBS = discover_jobs()

# Read-only jobs. Jobs that write tables are excluded because they return a plain scan of their output.
JOBS_WITH_INPUTS = [
    name
    for name, job in JOBS.items()
    if inspect.signature(job).parameters.keys() & {"data_dir", "store_dir"}
    == {"data_dir"}
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["employment_stl", "tourism_acf_features"])
def test_duplicates_are_aggregated_before_shuffling_by_series(spark, data_sets, name):
    shuffles = re.findall(
        r"(Exchange .*)\n(.*)", get_physical_plan(JOBS[name](spark, data_sets["small"]))
    )
    first_shuffle, first_shuffle_input = shuffles[-1]
    assert re.search(r"hashpartitioning\(\w+#\w+, (ds|date)#", first_shuffle)
    if name.startswith("load_"):
        series_shuffle, series_shuffle_input = shuffles[-2]
        assert "Aggregate" not in first_shuffle_input
        assert re.search(r"hashpartitioning\(zone_id#\w+, \d+\)", series_shuffle)
        assert re.search(
            r"HashAggregate\(keys=\[zone_id#\w+, date#\w+\], functions=\[.*\bavg\(",
            series_shuffle_input,
        )
    else:
        assert "partial_avg" in first_shuffle_input


def test_duplicate_points_are_limited_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "materialize", lambda df: df)
    points_df = spark.range(300).selectExpr("id", "array(double(id % 3)) AS vector")
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*vector.*\n(.*)",
        get_physical_plan(neighbours._rank_duplicates(points_df, k=5)),
    )
    assert shuffle_inputs and all(
        re.search("WindowGroupLimit.*Partial", node) for node in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("best_baseline_forecast", 1),
        ("gap_filled_backtest", 2),
        ("load_backcast", 1),
    ],
)
def test_plan_branches_reuse_file_scans(spark, data_sets, name, scans):
    assert (
        get_final_plan(JOBS[name](spark, data_sets["small"])).count("FileScan") == scans
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("route_economy_passengers", "EqualTo(fare_class,Economy)", None),
        ("employment_stl", "GreaterThanOrEqual(ds,1990-01-01T00:00)", None),
        ("prescription_seasonal_costs", "IsNotNull(atc2)", "atc2_desc"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, data_sets, capsys, name, pushed, unread
):
    JOBS[name](spark, data_sets["small"]).explain("formatted")
    scan = "".join(
        re.findall(r"(?:PushedFilters|ReadSchema).*", capsys.readouterr().out)
    )
    assert pushed in scan
    assert unread is None or unread not in scan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("baseline_backtest", "In(zone_id, [2,3])"), ("employment_stl", "In(unique_id")],
)
def test_series_filter_is_pushed_down(spark, data_sets, capsys, name, pushed):
    JOBS[name](spark, DataFolder(data_sets["small"], series=["2", 3])).explain(
        "formatted"
    )
    scans = re.findall("PushedFilters.*", capsys.readouterr().out)
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize("name", ["baseline_backtest"])
def test_hourly_rows_are_exploded_once_and_never_shuffled(spark, data_sets, name):
    plan = get_physical_plan(JOBS[name](spark, data_sets["small"]))
    post_explode_plan, _ = re.split("Generate (?:pos)?explode", plan)
    assert "Exchange" not in post_explode_plan

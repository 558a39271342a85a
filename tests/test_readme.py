"""Check that the README lists every job and that its examples run."""

import re
from pathlib import Path

from seasonloom.jobs import discover_jobs
from seasonloom.operators.rolling import rolling_month_mean
from seasonloom.plans.load.baselines import backtest_baselines
from seasonloom.plans.load.study import LOAD_PANEL, read_load_records
from tests.helpers import assert_same_rows, get_final_plan

README = (Path(__file__).resolve().parent.parent / "README.md").read_text(
    encoding="utf-8"
)


def test_readme_lists_all_jobs():
    jobs_section = README.split("\n## Jobs\n")[1].split("\n#")[0]
    assert sorted(re.findall(r"`(\w+)`", jobs_section)) == sorted(discover_jobs())


def test_examples_run_and_bucketed_table_avoids_shuffle(spark, data_sets, tmp_path):
    examples = "".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    exec(
        examples,
        {
            "spark": spark,
            "data_dir": data_sets["small"],
            "days_dir": str(tmp_path / "days"),
        },
    )
    bucketed_df = spark.table("load_days")
    assert "Exchange" not in get_final_plan(rolling_month_mean(bucketed_df, LOAD_PANEL))
    assert_same_rows(
        backtest_baselines(bucketed_df),
        backtest_baselines(read_load_records(spark, data_sets["small"])),
    )

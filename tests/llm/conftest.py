import re

import pytest

from tests.support import get_executed_plan


@pytest.fixture
def assert_no_python(spark, monkeypatch):
    """Assert that the final and checkpointed plans have no Python UDFs, Cartesian products or nested loop joins."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def check_plans(result):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop",
            "".join([*plans, get_executed_plan(result)]),
        )

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return check_plans

import pytest

from tests.llm.corpus import assert_native_plan


@pytest.fixture
def native_only(spark, monkeypatch):
    """Return a function asserting that a query plan has no Python execution or cross joins.

    The same check is applied to every DataFrame that is checkpointed during the test.
    """
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def check_plan(df):
        assert_native_plan(df)
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    return check_plan

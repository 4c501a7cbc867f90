"""Tables that are replaced at a chosen path."""

import pytest

from lapse.session import run_dir
from lapse.sources.online_table import upsert_latest


def test_an_unreadable_log_is_an_error(spark, monkeypatch):
    def refuse(*_):
        spark.sql("select * from a_table_that_is_missing").collect()

    monkeypatch.setattr(type(spark.read), "json", refuse)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        upsert_latest(spark, run_dir(spark, "versions-test"), spark.range(1), 1)

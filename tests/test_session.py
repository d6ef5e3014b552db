"""Scoped Spark settings are restored when their scope exits."""

from contextlib import ExitStack
from itertools import permutations

import pytest

from clickloom.session import scoped_settings

SETTING = "spark.sql.files.minPartitionNum"


@pytest.mark.parametrize("original", [None, "9"], ids=["unset", "set"])
def test_overlapping_scopes_restore_setting_in_any_exit_order(spark, original):
    for exit_order in permutations("123"):
        session = spark.newSession()
        scopes = {value: ExitStack() for value in "123"}
        if original:
            session.conf.set(SETTING, original)
        for value, scope in scopes.items():
            scope.enter_context(scoped_settings(session, {SETTING: value}))
        for value in exit_order:
            assert session.conf.get(SETTING, None) == max(scopes)
            scopes.pop(value).close()
        assert session.conf.get(SETTING, None) == original

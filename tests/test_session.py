"""Test that session configuration is restored after temporary overrides."""

from contextlib import ExitStack

import pytest

from gridcast.session import wide_steps_unfused

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_codegen_limit_is_restored_after_last_overlapping_context_exits(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError), ExitStack() as outer_stack:
        outer_stack.enter_context(wide_steps_unfused(session))
        with wide_steps_unfused(session):
            outer_stack.close()
            assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "2000"
            raise RuntimeError
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None


def test_user_configured_codegen_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(HUGE_METHOD_LIMIT_KEY, "8000")
    with wide_steps_unfused(session):
        assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"

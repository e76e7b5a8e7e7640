"""Tests for the utilities shared by the corpus operators."""

from contextlib import ExitStack

from creditloom.llm import corpus


def test_overlapping_shuffle_cleanup_contexts_restore_session_conf(spark):
    session = spark.newSession()
    conf_key = corpus._SHUFFLE_CLEANUP_CONF
    session.conf.set(conf_key, "false")
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(corpus._eager_shuffle_cleanup(session))
        second_stack.enter_context(corpus._eager_shuffle_cleanup(session))
        first_stack.close()
        assert session.conf.get(conf_key) == "true"
    assert session.conf.get(conf_key) == "false"

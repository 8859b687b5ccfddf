"""Physical plans: parse once, reduce before shuffling, stay in the JVM, prune and push down."""

import contextlib
import io

from tests.conftest import data_dir
from tidemark.plans import state


def plan(df, mode="formatted"):
    """The plan text `explain` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_flagship_parses_each_record_once_and_reduces_before_the_shuffle(spark):
    df = state.apply_changes(spark, data_dir("sf0.001"))
    text = plan(df)
    assert text.count("from_json") == 1
    assert "partial_max" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_feed_scan_prunes_columns_and_pushes_the_topic_filter(spark):
    df = state.apply_changes(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,dbserver1.public.orders)]" in text
    feed_scans = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "value:binary" in line]
    assert feed_scans
    for line in feed_scans:
        assert "key:" not in line and "timestamp:" not in line

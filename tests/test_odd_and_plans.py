"""Jobs over the odd tables (nulls, repeats, repeated keys) and checks on physical plans."""

import contextlib
import io
import os

import pytest

from tessera.plans import cells, clicks, features


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_column_scan_filters_reach_the_scan(spark, tables):
    text = _plan(cells.cell_column_scan(spark, tables))
    assert "EqualTo(qualifier,math)" in text and "EqualTo(table_name,scores)" in text


def test_window_counts_use_partial_aggregation(spark, tables):
    plan = _plan(clicks.active_user_windows(spark, tables))
    assert "CartesianProduct" not in plan

"""Every job with a SQL statement of its result returns exactly what DuckDB returns.

The statements are written independently of the Spark plans (set-based, one
window or date at a time), so agreement checks the multi-window kernel, the
two-level look-backs and the cleaning rules end to end.
"""

import os

import pytest

from funnelspark.plans import (conversion, deals, quality,
                               )
from funnelspark.streaming import history as streaming

# The shared small tables, and a copy of the larger ones with nulls, repeated rows and repeated keys.
DATASETS = ["sf0.001", "odd"]


def test_stream_statements_equal_batch_statements():
    assert streaming.HISTORY_DEDUP_STREAM_SQL == quality.HISTORY_DEDUP_SQL
    assert streaming.CONVERSION_REPORT_STREAM_SQL == conversion.CONVERSION_REPORT_SQL

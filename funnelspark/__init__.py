"""funnelspark: sales-funnel analytics on Spark DataFrames.

The package turns a CRM's log of deal field edits into funnel measures:
cleaned stage transitions, the share of deals that advance out of each stage
over trailing windows, backfills of those figures, time in stage, setbacks by
fiscal period, and the publishing of results to files, SQL tables and record
services. Every operator is a function from DataFrames to DataFrames; the
funnel itself is configuration (:class:`funnelspark.funnel.Funnel`).

Sub-packages:

* ``sources``   - readers and writers (Parquet tables, CSV, JDBC, record pages,
                  spreadsheet workbooks, record services).
* ``functions`` - column-level helpers (dates, fiscal periods, ratios).
* ``operators`` - DataFrame-level building blocks (cleaning, rate kernel,
                  transitions, setbacks, data quality, absorbing chains).
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel

__all__ = ["DEFAULT_FUNNEL", "Funnel"]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    The few steps that run Python inside tasks (record publishing, workbook
    parsing, small linear solves) then work on executors where the package is
    not installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:   # pyspark without its bundled cloudpickle
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""kessan: earnings-calendar and market reference data on Spark.

The package turns landed raw inputs (paged REST responses, exchange index
pages, Excel workbooks, calendar-window requests and watchlists) into clean
tables and subscribable iCalendar feeds.  Every operator is a plain function
over DataFrames or Columns, so jobs are lazy Spark plans that Catalyst
optimises as a whole.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""pricelens: egg price sheet cleaning and regional price signals on Spark.

Raw market price sheets (one row per delivered sheet, one row per sheet
line) are cleaned into a typed observations table, which feeds the
dashboard reports: summary figures, regional comparison, weekly trends,
short-term direction and volatility ratings.  Every operator is a lazy
DataFrame-to-DataFrame function; jobs in :mod:`pricelens.plans` write
tables and :mod:`pricelens.streaming` keeps them current as deliveries
arrive.
"""

from pricelens.operators.selection import Selection

__all__ = ["Selection"]

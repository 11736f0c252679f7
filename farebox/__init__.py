"""farebox: taxi trip analytics on Spark SQL and MLlib.

The package answers five questions about a table of metered taxi trips --
where and when people ride, how far and how fast, how they pay and tip, which
zones have similar prices, and how well fares and demand can be predicted --
with composable ``DataFrame -> DataFrame`` operators.

* ``farebox.sources``   readers with declared schemas, report writers
* ``farebox.functions`` column expressions: parsing, wall-clock time, bins
* ``farebox.operators`` cleaning, aggregation, joins, windows, models
* ``farebox.plans``     ready-made jobs over a folder of trip tables
* ``farebox.streaming`` the same reports kept current as rows arrive
"""

__version__ = "0.1.0"

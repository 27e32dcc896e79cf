"""ledgerloom: business-table cleaning, profiling and reporting on Apache Spark.

The package is a library of plain ``DataFrame -> DataFrame`` functions built from
built-in Spark SQL expressions, so every step stays inside Catalyst and
whole-stage code generation:

* ``ledgerloom.functions``  column helpers (exact ratios, completed months, list splitting)
* ``ledgerloom.operators``  reusable cleaning, profiling and analytic operators
* ``ledgerloom.sources``    typed readers, CSV loading and versioned table sinks
* ``ledgerloom.plans``      the ready-made analyses, one module per business domain
* ``ledgerloom.streaming``  the live hourly till-sales dashboard
"""

__version__ = "0.1.0"

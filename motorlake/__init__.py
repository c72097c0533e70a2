"""motorlake: vehicle catalogue, sales and review analytics on Apache Spark.

The library loads uploaded CSV files into typed tables with generated keys,
profiles and validates them, and computes sales and review reports as
DataFrame / Spark SQL jobs.  Every function builds a lazy plan that Catalyst
optimizes; only loads, checks and sinks trigger Spark actions.

Sub-packages:

* ``sources``   - table folders, CSV uploads, JDBC exchange
* ``functions`` - column expressions (CSV field parsing, number coercion)
* ``operators`` - reusable DataFrame operators (joins, ranking, ids, profiling, checks)
* ``plans``     - the reports and jobs built from the operators
* ``streaming`` - Structured Streaming versions of the loads and reports
"""

__version__ = "0.1.0"

"""loglens: log and clickstream analytics on Spark DataFrames.

Raw log lines (one row per line: ``line_id``, ``file_name``, ``value``) are
parsed into typed tables with Spark column expressions, and every analysis is a
lazy function from DataFrames to a DataFrame, so Catalyst plans, prunes and
pushes down each job as a whole.

Sub-packages:

* ``functions`` - column expressions for the shared line rules (CR, Split, Integer).
* ``sources``   - readers for the line tables and parsers for each log layout, plus sinks.
* ``operators`` - reusable table operators: kind counting, top-k, session successor.
* ``plans``     - the analyses themselves, one module per subject.
* ``streaming`` - Structured Streaming versions of the analyses.
* ``jobs``      - one ``(spark, tables_dir)`` entry point per analysis.
"""

__version__ = "0.1.0"

"""dbfleet: move and audit the data of a fleet of relational databases with Spark.

The package has five layers:

- ``sources``: reading the exported fleet tables, databases given as folders of
  tables or JDBC URLs, backup locations and their manifests.
- ``functions``: column expressions shared by the operators (engine names,
  identifier quoting, ACL and SQL-literal tokenising, checksums, URIs).
- ``operators``: DataFrame-to-DataFrame transformations, one per report or
  conversion, plus the data-movement operations (backup, restore, copy).
- ``plans``: runnable jobs taking ``(spark, tables_dir)``; each loads its input
  tables and calls the operators. Reference SQL for checking a job sits beside it.
- ``streaming``: Structured Streaming jobs that keep tables and backups current.
"""

__version__ = "0.1.0"

"""ledgerloom: monthly revenue-allocation workbooks to one clean fact table, on Spark.

Subpackages: ``functions`` (column rules), ``sources`` (store tables, file
discovery, workbook decoding), ``operators`` (sheet, header, key, audit and
report operators), ``plans`` (the load, sinks and ready-to-run jobs) and
``streaming`` (streaming and incremental loads, arrival watermarks).
"""

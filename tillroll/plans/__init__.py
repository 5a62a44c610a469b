"""Jobs over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``invoice_lines.parquet``,
``detail_requests.parquet``, ``rule_files.parquet``).  Operators do the
work; these functions only read, compose, and store where a job must.
"""

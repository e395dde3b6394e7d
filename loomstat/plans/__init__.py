"""Jobs of ``(spark, tables_dir)`` that read the stored tables, compose the
operators and return (or write) their results, with SQL statements of the
results where SQL can state them."""

"""Ready-made analyses, one module per business domain.

Each analysis is a plain function over input DataFrames. Each also has a
``*_job(spark, root)`` form that reads the raw tables under ``root`` and a
``*_SQL`` statement that restates the result for DuckDB, used by the tests.
"""

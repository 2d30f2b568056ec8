"""Analytical queries. Each takes a SparkSession and `data`, and returns a DataFrame.

Queries do not publish output; the jobs do. Where a query can be expressed in SQL, a `.sql` file of
the same name sits next to its code, and the tests check that both give the same result.
"""

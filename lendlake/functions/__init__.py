"""Row-level logic shared by the jobs.

Scalar helpers take and return Spark SQL expression strings, for use in ``selectExpr``, ``where``
and ``expr``. Helpers named ``with_...`` add columns to a DataFrame.
"""

"""Column expressions shared by every job: dates, rates, flags and labels.

Arguments are column names or any Spark SQL expression, such as ``rate("sum(is_otif)", "count(*)")``.
"""

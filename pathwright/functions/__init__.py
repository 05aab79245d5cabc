"""Column expressions. Each function takes and returns ``pyspark.sql.Column`` objects, so the
work stays inside Spark's code-generated expression evaluation."""

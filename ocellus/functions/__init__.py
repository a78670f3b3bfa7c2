"""Column expressions shared by the jobs. All use Spark built-in functions, with no Python UDFs."""

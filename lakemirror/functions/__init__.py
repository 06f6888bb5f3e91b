"""Column expressions that use only Spark built-in functions. Arguments are column names or SQL expressions."""

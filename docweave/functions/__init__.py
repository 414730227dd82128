"""Column-expression helpers built from Spark built-ins (JVM side, code-generated)."""

"""Column-level rules, written as Spark SQL expressions so that they run inside the JVM."""

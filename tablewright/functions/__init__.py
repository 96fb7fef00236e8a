"""Column expressions. All are built from Spark built-ins, so they run inside the JVM."""

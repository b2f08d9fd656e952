"""Column expressions: everything here is a built-in Spark expression that runs in
generated JVM code; no Python runs per row."""

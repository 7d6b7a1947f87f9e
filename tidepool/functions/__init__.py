"""Column expressions: JVM-style splitting, strict number parsing and line parsers."""

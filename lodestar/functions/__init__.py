"""Column-level helpers: number parsing, Java-style rendering, vector checks."""

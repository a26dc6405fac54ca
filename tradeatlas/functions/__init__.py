"""Column expressions (JVM-side) and the few small per-row helpers."""

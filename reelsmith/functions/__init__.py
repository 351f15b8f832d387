"""Column expressions that parse raw cells and free text into typed values, all evaluated in the JVM."""

"""Column expressions that clean and parse individual values. All of them run in the JVM."""

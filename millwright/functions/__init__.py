"""Column expressions for text, timestamps, numbers and CSV fields. All of them run in the JVM."""

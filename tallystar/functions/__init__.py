"""Column expressions for money, dates, labels and string parsing. All of them run in the JVM."""

"""Column expressions for dates and hours, area codes and geometry. All run natively in the JVM."""

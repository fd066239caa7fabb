"""Column expressions. All run in the JVM except the tail probabilities, which use pandas UDFs."""

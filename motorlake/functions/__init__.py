"""Column expressions used by the loads and checks; all run inside the JVM."""

"""Column expressions used to build rules and profiles. All of them run inside the JVM."""

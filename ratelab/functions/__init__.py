"""Column expressions shared by several jobs.  All run inside the JVM."""

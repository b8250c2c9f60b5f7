"""Column expressions shared by the operators.  Each returns a ``Column`` built
only from Spark built-ins, so it stays inside the JVM."""

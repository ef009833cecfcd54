"""Column expressions shared by the lake's jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

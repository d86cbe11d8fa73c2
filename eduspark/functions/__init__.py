"""Column functions: pure ``Column -> Column`` expressions built from Spark
built-ins, so they stay inside whole-stage code generation."""

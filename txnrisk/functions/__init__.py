"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation.
"""

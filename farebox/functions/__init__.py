"""Column expressions: parsing, wall-clock time, bins, labels and geometry.

Everything here is a native Spark expression (whole-stage codegen), except
the chi-square tail probability, which is one scalar per test.
"""

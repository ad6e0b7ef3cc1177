"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. ``kernels`` contains the array code that runs on executors;
all other modules build Spark query plans.
"""

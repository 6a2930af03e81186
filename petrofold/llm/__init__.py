"""Operators that prepare documents for training language models.

Every operator takes DataFrames and returns one; none collects documents,
links or fingerprints. They read only the columns they name, so other
columns may carry any name. A null text counts as an empty one.
"""

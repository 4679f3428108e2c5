"""Batch DataFrame transformations. Projection-only operators also accept streaming DataFrames."""

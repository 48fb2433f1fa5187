"""Preparation of language-model training text: whole-table jobs over documents,
pages and vectors.

Every module holds one operator as functions from DataFrames to a DataFrame,
followed by the job that applies it to a table folder. Shared steps (reading,
folds, labelled samples, Arrow kernels) are in ``tables``.
"""

from feedlens.session import ship_package

# Executors need not have this package installed: kernels travel by value.
ship_package()

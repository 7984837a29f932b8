"""Operators for preparing language-model training text on Spark.

Each module holds one operator that takes and returns DataFrames;
:mod:`panelkit.llm.queries` applies them to a folder of tables.
"""

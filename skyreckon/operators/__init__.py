"""Reusable ``DataFrame -> DataFrame`` transformations, parameterised by column names.

Column names that start with an underscore are reserved for the operators' internal columns.
Grouping column names must also not collide with aggregate column names, such as ``value``,
``count``, ``n`` or ``total``.
"""

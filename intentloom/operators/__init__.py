"""Operators: DataFrame transformations implemented as plain functions."""

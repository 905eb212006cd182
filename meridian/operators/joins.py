"""Joins of a fact table to its dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join a fact table to a dimension on equal ``keys``.

    No hint is given: adaptive execution broadcasts the dimension if its measured bytes allow
    it and shuffles otherwise.
    """
    return fact.join(dim, list(keys), how)

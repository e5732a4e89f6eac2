"""Working out a column once where a lambda uses it many times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is not worked out again for each element that a lambda in ``use`` visits."""
    return F.transform(F.array(value), use)[0]

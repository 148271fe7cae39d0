"""Vectorized Arrow UDFs whose results are referenced by many expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType


def batched_function(func: Callable, return_type: DataType) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to Arrow arrays.

    The UDF is marked nondeterministic only so that Catalyst evaluates it once. A deterministic call is inlined into
    every expression that references its result, and a feature table references each summary dozens of times.
    """
    return arrow_udf(func, return_type).asNondeterministic()

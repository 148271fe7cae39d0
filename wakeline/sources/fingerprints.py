"""Fingerprints of a step's inputs, which later runs use to check whether its saved output is still valid."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def fingerprint(*inputs: object) -> str:
    """Return a hex digest of the inputs. DataFrames are hashed by content, regardless of row order."""
    hash_inputs = [
        _compute_count_and_checksum(value) if isinstance(value, DataFrame) else value
        for value in inputs
    ]
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:32]


def _compute_count_and_checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()
    )

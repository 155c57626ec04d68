"""The split into training rows and held-out rows that all trained operators share."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_training_fold(key: str) -> Column:
    """False for the fifth of all keys whose CRC-32, taken of the key as text, is divisible by 5."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0

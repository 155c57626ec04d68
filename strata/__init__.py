"""strata: contract-driven Bronze, Silver and Gold layers on Spark.

Raw landed files become validated, analysis-ready tables: CSV text is parsed
with row-level lineage, record fields are typed, duplicates are removed keeping
the first copy, invalid rows are quarantined with their reasons, features are
derived, table-level assertions run, and every layer is written as Parquet with
audit and summary metrics.  Every operator is a DataFrame transformation built
from Spark's own expressions.
"""

from .contract import BinSpec, Condition, FieldSpec, MetricSpec, RecordContract
from .presets import CARDIAC

__all__ = ["BinSpec", "Condition", "FieldSpec", "MetricSpec", "RecordContract", "CARDIAC"]

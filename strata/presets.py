"""The cardiac patient-record contract, the worked example shipped with strata.

The values below are the domain rules of the record: the 14 fields in their
record order, the closed code sets and ranges a valid record obeys, the three
labelled band presets, the low heart-rate flag and the four risk factors.
"""

from __future__ import annotations

from .contract import (
    DECIMAL,
    BinSpec,
    Condition,
    FieldSpec,
    MetricSpec,
    RecordContract,
)

# Record fields in record order, with their code sets and closed ranges.
CARDIAC_FIELDS = (
    FieldSpec("age", value_range=(18, 100)),
    FieldSpec("sex", allowed=(0, 1)),
    FieldSpec("cp", allowed=(0, 1, 2, 3)),
    FieldSpec("trestbps", value_range=(50, 250)),
    FieldSpec("chol", value_range=(50, 700)),
    FieldSpec("fbs", allowed=(0, 1)),
    FieldSpec("restecg", allowed=(0, 1, 2)),
    FieldSpec("thalach", value_range=(40, 250)),
    FieldSpec("exang", allowed=(0, 1)),
    FieldSpec("oldpeak", kind=DECIMAL, value_range=(0, 10)),
    FieldSpec("slope", allowed=(0, 1, 2)),
    FieldSpec("ca", allowed=(0, 1, 2, 3, 4)),
    FieldSpec("thal", allowed=(0, 1, 2, 3)),
    FieldSpec("target", allowed=(0, 1)),
)

# Band presets: right-closed bins, the lowest including its lower edge.
AGE_GROUP = BinSpec(
    "age_group", "age",
    (0, 39, 49, 59, 69, 120),
    ("under_40", "40_49", "50_59", "60_69", "70_plus"),
)
BLOOD_PRESSURE_CATEGORY = BinSpec(
    "blood_pressure_category", "trestbps",
    (0, 119, 129, 139, 179, 300),
    ("normal", "elevated", "hypertension_stage_1", "hypertension_stage_2",
     "hypertensive_crisis"),
)
CHOLESTEROL_CATEGORY = BinSpec(
    "cholesterol_category", "chol",
    (0, 199, 239, 1000),
    ("desirable", "borderline_high", "high"),
)

# Low maximum heart rate flag and the four risk factors that are counted.
LOW_MAX_HEART_RATE = Condition("thalach", "<", 100)
RISK_FACTORS = (
    Condition("trestbps", ">=", 140),
    Condition("chol", ">=", 240),
    Condition("fbs", "==", 1),
    Condition("exang", "==", 1),
)

# Summary means, in report order.
CARDIAC_MEANS = (
    MetricSpec("average_age", "age"),
    MetricSpec("average_cholesterol", "chol"),
    MetricSpec("average_resting_blood_pressure", "trestbps"),
)

CARDIAC = RecordContract(
    fields=CARDIAC_FIELDS,
    label="target",
    bins=(AGE_GROUP, BLOOD_PRESSURE_CATEGORY, CHOLESTEROL_CATEGORY),
    flags=(("low_max_heart_rate", LOW_MAX_HEART_RATE),),
    score_name="risk_factor_count",
    score_terms=RISK_FACTORS,
    id_column="patient_record_id",
    means=CARDIAC_MEANS,
    extra_text_columns=("note", "visit_date"),
)

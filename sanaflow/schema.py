"""The survey data contract and the feature-view layout.

These values define what the workflow expects of its inputs: the answer
columns of the raw survey in export order, their valid inclusive ranges,
the missing-value sentinel for BMI, and the 21 features the feature store
serves, in view order.
"""

from __future__ import annotations

LABEL = "Diabetes_012"

# The 22 answer columns of the raw survey export, in export order.
SURVEY_ANSWERS = [
    "Diabetes_012", "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke",
    "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump",
    "AnyHealthcare", "NoDocbcCost", "GenHlth", "MentHlth", "PhysHlth", "DiffWalk",
    "Sex", "Age", "Education", "Income",
]

# Valid inclusive range of every answer column.
_FLAGS = [
    "HighBP", "HighChol", "CholCheck", "Smoker", "Stroke", "HeartDiseaseorAttack",
    "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare",
    "NoDocbcCost", "DiffWalk", "Sex",
]
VALID_RANGES: dict[str, tuple[float, float]] = {
    "Diabetes_012": (0.0, 2.0),
    **{c: (0.0, 1.0) for c in _FLAGS},
    "BMI": (10.0, 100.0),
    "GenHlth": (1.0, 5.0),
    "MentHlth": (0.0, 30.0),
    "PhysHlth": (0.0, 30.0),
    "Age": (1.0, 13.0),
    "Education": (1.0, 6.0),
    "Income": (1.0, 8.0),
}

# Measurement level of each answer, for the data dictionary.
CONTINUOUS = ["BMI", "MentHlth", "PhysHlth"]
ORDINAL = ["GenHlth", "Age", "Education", "Income"]


def answer_kind(column: str) -> str:
    if column == LABEL:
        return "target"
    if column in CONTINUOUS:
        return "continuous"
    if column in ORDINAL:
        return "ordinal"
    return "binary"


# BMI uses 0 as its missing-value placeholder.
BMI_SENTINEL = 0.0
# Lowest BMI the outlier capping may clip to.
BMI_FLOOR = 10.0
# Answers that carry almost no information and are dropped in cleaning.
LOW_INFORMATION = ["CholCheck", "AnyHealthcare"]

# Yes/no risk factors used in the conditional rate table.
RISK_FLAGS = [
    "HighBP", "HighChol", "Smoker", "Stroke", "HeartDiseaseorAttack",
    "PhysActivity", "Fruits", "Veggies", "DiffWalk",
]

# The 21 features of the feature view, in view order: the 19 kept answers
# followed by two derived risk features.
KEPT_ANSWERS = [c for c in SURVEY_ANSWERS if c != LABEL and c not in LOW_INFORMATION]
FEATURES = KEPT_ANSWERS + ["age_metabolic_risk", "HealthRiskScore"]

ENTITY_KEY = "patient_id"
# Time to live of the feature view, in days.
FEATURE_TTL_DAYS = 3650
# Constant event time stamped on freshly keyed survey rows.
FEATURE_EPOCH = "2024-01-01 00:00:00"

# Text shown for the two binary predictions.
PREDICTION_LABELS = {1: "Diabetes/At risk", 0: "No diabetes"}
# Class-1 cut used when a model has no saved threshold.
DEFAULT_THRESHOLD = 0.40

# Model families in their fixed preference order (ties go to the earlier).
FAMILIES = ["logistic_regression", "random_forest", "decision_tree", "boosted_trees"]

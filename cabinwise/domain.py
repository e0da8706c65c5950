"""Domain constants for the booking data and the flight-class model."""

# Flight classes in cabin order, mapped to the slugs used in column names.
CLASS_SLUGS = {
    "economic": "economic",
    "premium": "premium",
    "firstClass": "first_class",
}
CABIN_CLASSES = tuple(CLASS_SLUGS)

# Documented gender values; "none" means undisclosed and is a regular category.
GENDERS = ("male", "female", "none")

# Age groups as inclusive (min, max) ranges. Models use the default group for any other age.
AGE_BANDS = ((21, 30), (31, 40), (41, 50), (51, 65))
AGE_LABELS = tuple(f"{min_age}-{max_age}" for min_age, max_age in AGE_BANDS)
DEFAULT_AGE_GROUP = 1

# The target column, and the feature columns in model input order.
TARGET = "flight_type"
NUMERIC_FEATURES = (
    "price",
    "distance",
    "flight_hours",
    "age",
    "age_group",
    "hotel_days",
    "hotel_total",
    "hotel_booked",
    "travel_month",
)
TEXT_FEATURES = ("agency", "gender", "company", "origin", "destination")
LOG_FEATURES = ("price_log", "hotel_total_log")
FEATURES = NUMERIC_FEATURES + TEXT_FEATURES + LOG_FEATURES

# Model families; ties on score go to the one listed first.
MODEL_NAMES = ("logistic_regression", "random_forest", "boosted_trees")

# Sentinel for the predicted class and model name when a trip cannot be scored.
FAILED_PREDICTION = "error"

SEED = 42

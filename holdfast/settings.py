"""Business constants shared by all jobs."""

from datetime import date

# Default as-of date for jobs. Labels never depend on the system clock, so they are reproducible
# across runs.
AS_OF = date(2024, 8, 22)
CHURN_DAYS = 90

COMPLETED = "completed"
ORDER_STATUSES = (COMPLETED, "cancelled", "returned", "pending")

KEY = "customer_id"
LABEL = "churned"
# Required columns of a labelled customer file, and the model features derived from them.
REQUIRED_COLUMNS = (
    KEY,
    "country",
    "signup_date",
    "marketing_opt_in",
    "total_orders",
    LABEL,
)
MODEL_FEATURES = (
    "total_orders",
    "country_encoded",
    "signup_year",
    "signup_month",
    "marketing_opt_in",
)
DEFAULT_SIGNUP_YEAR = 2020
DEFAULT_SIGNUP_MONTH = 1

SEED = 42
TEST_FRACTION = 0.2
PRODUCTION = "Production"

DRIFT_BINS = 10
DRIFT_THRESHOLD = 0.2

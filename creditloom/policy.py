"""The lender's business rules. Operators use these as defaults that callers can override."""

from dataclasses import dataclass
from datetime import date

from creditloom.months import month_starts

REPORTING_MONTHS = month_starts("2023-01-01", "2024-12-01")

# Loans originated before this date reach maturity within the reporting months.
MATURITY_CUTOFF = date(2024, 1, 1)
FINAL_INSTALLMENT = 10

# Models are trained on decisions before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 1, 1)

# In prebuilt training sets, decisions from this date up to TRAINING_CUTOFF are held out for validation.
VALIDATION_START = date(2023, 10, 1)


@dataclass(frozen=True)
class LabelDefinition:
    """A loan is bad if it is at least ``dpd`` days past due at month on book ``mob``."""

    dpd: int = 30
    mob: int = 6

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"


DEFAULT_LABEL = LabelDefinition()


@dataclass(frozen=True)
class Bound:
    """The valid range of a column. Omitted limits are unbounded."""

    column: str
    at_least: float | None = None
    at_most: float | None = None
    below: float | None = None


# Rows that violate any of these bounds are excluded from the feature store.
OUTLIER_BOUNDS = (
    Bound("age", at_least=18, at_most=100),
    Bound("interest_rate", at_least=0, at_most=100),
    Bound("num_bank_accounts", at_least=0, at_most=50),
    Bound("num_credit_card", at_least=0, at_most=50),
    Bound("monthly_balance", at_least=-100_000, at_most=100_000),
    Bound("num_of_loan", at_most=20),
    Bound("num_of_delayed_payment", at_most=100),
    Bound("num_credit_inquiries", at_most=1_000),
    Bound("total_emi_per_month", below=100_000),
    Bound("amount_invested_monthly", below=100_000),
    Bound("monthly_inhand_salary", below=1_000_000),
    Bound("annual_income", below=10_000_000),
    Bound("outstanding_debt", below=10_000_000),
)

# Right-skewed columns to log-transform. The balance can be negative, so it is shifted first.
LOG_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
    "num_credit_inquiries",
)
SHIFTED_LOG_COLUMN = "monthly_balance"

# Maps each ratio feature to its (numerator, denominator) columns.
RATIOS = {
    "debt_to_income_ratio": ("outstanding_debt", "annual_income"),
    "emi_to_income_ratio": ("total_emi_per_month", "monthly_inhand_salary"),
    "invest_to_income_ratio": ("amount_invested_monthly", "monthly_inhand_salary"),
    "credit_inquiry_to_loan_ratio": ("num_credit_inquiries", "num_of_loan"),
}

# Columns that the log and ratio features make redundant for modelling.
COLLINEAR_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
    "monthly_inhand_salary_log",
)

# Maps each free-form categorical column to the placeholder values that models treat as missing.
CATEGORY_PLACEHOLDERS = {
    "occupation": ("na",),
    "credit_mix": ("na",),
    "payment_of_min_amount": ("na", "nm"),
}

# Valid payment behaviour values.
PAYMENT_BEHAVIOURS = tuple(
    f"{spending}_spent_{size}_value_payments"
    for spending in ("low", "high")
    for size in ("small", "medium", "high")
)

UNSPECIFIED_LOAN_TYPE = "not specified"
EMPLOYED_OCCUPATION = "employed"

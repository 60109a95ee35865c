"""Filter rules that identify successful in-person payments.

Labels must match exactly, and a null fails every rule.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The labels that terminals write to `is_fraud`, `use_chip` and `errors`.
FRAUD = "Yes"
NOT_FRAUD = "No"
ONLINE = "Online Transaction"
NO_ERRORS = ""


def is_fraud() -> Column:
    """Check whether a transaction is labelled as fraud. An invalid label satisfies neither this nor `is_not_fraud`."""
    return F.col("is_fraud") == FRAUD


def is_not_fraud() -> Column:
    return F.col("is_fraud") == NOT_FRAUD


def is_in_person() -> Column:
    return F.col("use_chip") != ONLINE


def is_error_free() -> Column:
    return F.col("errors") == NO_ERRORS


def has_positive_amount() -> Column:
    return F.col("amount_usd") > 0


def passes_label_rules() -> Column:
    """Combine the rules that need no parsing and therefore support predicate pushdown to a columnar scan."""
    return is_not_fraud() & is_in_person() & is_error_free()


def is_accepted() -> Column:
    return passes_label_rules() & has_positive_amount()


def status() -> Column:
    """Return a transaction's first rejection reason, or 'accepted' if and only if `is_accepted` is true."""
    is_malformed = (
        F.isnull("is_fraud")
        | F.isnull("errors")
        | F.isnull("use_chip")
        | F.isnull("amount")
    )
    return (
        F.when(is_malformed, "malformed")
        .when(~is_not_fraud(), "fraud")
        .when(~is_error_free(), "error")
        .when(~is_in_person(), "online")
        .when(F.isnull("amount_usd"), "bad_amount")
        .when(~has_positive_amount(), "non_positive")
        .otherwise("accepted")
    )

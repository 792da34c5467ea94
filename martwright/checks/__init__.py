"""Data-quality checks.

Define a check once, then call its ``violations`` or ``failures`` method on a DataFrame, or run it
with other checks using :func:`run_suite`::

    Unique("customer_id", where="NOT _deleted").violations(profiles)
"""

from martwright.checks.base import Check, RowCheck, SummaryCheck
from martwright.checks.comparisons import (
    CardinalityEquality,
    Equality,
    EqualRowCount,
    FewerRowsThan,
    row_counts,
)
from martwright.checks.content import (
    AtLeastOne,
    NotConstant,
    NotNullProportion,
    Recency,
)
from martwright.checks.rows import (
    AcceptedRange,
    ColumnsEqual,
    ExpressionIsTrue,
    NotEmptyString,
    NotNull,
)
from martwright.checks.sequences import (
    GAP_RULES,
    MutuallyExclusiveRanges,
    SequentialValues,
)
from martwright.checks.suite import SuiteResult, run_suite
from martwright.checks.values import (
    AcceptedValues,
    NotAcceptedValues,
    Relationships,
    Unique,
    UniqueCombination,
)

__all__ = [
    "GAP_RULES",
    "AcceptedRange",
    "AcceptedValues",
    "AtLeastOne",
    "CardinalityEquality",
    "Check",
    "ColumnsEqual",
    "EqualRowCount",
    "Equality",
    "ExpressionIsTrue",
    "FewerRowsThan",
    "MutuallyExclusiveRanges",
    "NotAcceptedValues",
    "NotConstant",
    "NotEmptyString",
    "NotNull",
    "NotNullProportion",
    "Recency",
    "Relationships",
    "RowCheck",
    "SequentialValues",
    "SuiteResult",
    "SummaryCheck",
    "Unique",
    "UniqueCombination",
    "row_counts",
    "run_suite",
]

"""Column-expression helpers: parsing, exact rounding and label lookups."""
from climetric.functions.numbers import (
    from_tenths,
    lenient_number,
    mean_of_tenths,
    ratio_half_even,
    round1,
    strict_date,
    strict_int,
    strict_number,
    tenths,
    text_problem,
)

__all__ = [
    "from_tenths", "lenient_number", "mean_of_tenths", "ratio_half_even", "round1",
    "strict_date", "strict_int", "strict_number", "tenths",
    "text_problem",
]

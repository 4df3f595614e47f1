"""Column expressions shared by the operators."""

from shoplake.functions.text import (
    EMAIL_PATTERN,
    fully_matches,
    lower_trimmed,
    title_case,
    trim_spaces,
    upper_trimmed,
)
from shoplake.functions.money import MONEY, amount, round_price, to_money

__all__ = [
    "EMAIL_PATTERN",
    "MONEY",
    "amount",
    "fully_matches",
    "lower_trimmed",
    "round_price",
    "title_case",
    "to_money",
    "trim_spaces",
    "upper_trimmed",
]

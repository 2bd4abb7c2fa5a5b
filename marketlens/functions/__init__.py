"""Column expressions shared by the operators: money, time and score handling."""

from marketlens.functions.money import (
    MONEY,
    exact_sum,
    half_up,
    half_up_quotient,
    money,
    to_double,
)
from marketlens.functions.scores import parse_score
from marketlens.functions.time import (
    delay_flag,
    order_date,
    seconds_between,
)

__all__ = [
    "MONEY",
    "delay_flag",
    "exact_sum",
    "half_up",
    "half_up_quotient",
    "money",
    "order_date",
    "parse_score",
    "seconds_between",
    "to_double",
]

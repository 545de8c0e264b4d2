"""Column expressions shared by the operators: JSON, time parsing, rounding."""

from riskstream.functions.jsonfields import is_object, parse_object
from riskstream.functions.numeric import round_half_up
from riskstream.functions.timeparse import (
    consumer_event_time,
    epoch_second,
    parse_payment_time,
    parse_training_time,
)

__all__ = [
    "consumer_event_time",
    "epoch_second",
    "is_object",
    "parse_object",
    "parse_payment_time",
    "parse_training_time",
    "round_half_up",
]

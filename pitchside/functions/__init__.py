"""Column expressions: JVM-side building blocks shared by the operators."""

from pitchside.functions.numeric import (
    is_decimal_text,
    micro_units,
    numeric_text,
    ratio,
)
from pitchside.functions.text import image_path
from pitchside.functions.time import is_kickoff_text, parse_kickoff

__all__ = [
    "image_path",
    "is_decimal_text",
    "is_kickoff_text",
    "micro_units",
    "numeric_text",
    "parse_kickoff",
    "ratio",
]

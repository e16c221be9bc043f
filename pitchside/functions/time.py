"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kickoff text as the feed sends it: an ISO-8601 UTC instant such as 2031-08-16T19:00:00Z.
KICKOFF_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
KICKOFF_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_kickoff(text: Column) -> Column:
    """Kickoff text to a TIMESTAMP (the UTC instant); NULL, empty or invalid text gives NULL.

    The trailing 'Z' is parsed as the zone, so the result does not depend on the
    session time zone.
    """
    return F.when(text.rlike(KICKOFF_PATTERN), F.try_to_timestamp(text, F.lit(KICKOFF_FORMAT)))


def is_kickoff_text(text: Column) -> Column:
    """True for NULL or empty kickoff text and for text that parses as a kickoff instant."""
    return text.isNull() | (text == F.lit("")) | parse_kickoff(text).isNotNull()

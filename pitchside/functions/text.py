"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_path(team_name: Column) -> Column:
    """Badge path of a club: '/' + lower-cased name with every space as '_' + '.svg'.

    Other characters (dots, apostrophes, hyphens, digits, accents) are kept, and
    a double space gives two underscores. A NULL name gives NULL.
    """
    return F.concat(F.lit("/"), F.translate(F.lower(team_name), " ", "_"), F.lit(".svg"))

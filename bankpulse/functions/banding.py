"""Age bands, evaluated natively instead of through a per-row Python function."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_group(age="Age") -> Column:
    """Decade band of an age.

    Below 20 (including 0 and negatives) -> '10s'; 20..99 -> '20s'..'90s';
    100 and over -> '100+'; NULL -> NULL.
    """
    a = F.col(age) if isinstance(age, str) else age
    decade = F.concat((a - a % 10).cast("string"), F.lit("s"))
    return F.when(a < 20, F.lit("10s")).when(a >= 100, F.lit("100+")).when(a.isNotNull(), decade)

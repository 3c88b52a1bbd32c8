"""The train/holdout split used to evaluate the catalog models."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_INTERVAL = 5


def is_held_out() -> Column:
    """Return true for every fifth ``seq``. Holdout books are scored but excluded from training."""
    return col("seq") % HOLDOUT_INTERVAL == 0

"""Train/test splitting and reporting of model evaluation metrics."""

import logging
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from certifeed.registry.schema import NUMBER


def is_in_training_split() -> Column:
    """Return true for training fiches. Those whose number ends in 0 or 5 (about 20%) are held out."""
    return ~col(NUMBER).rlike(r"[05]\z")


class Evaluation(NamedTuple):
    """Model and baseline scores on `held_out` test examples. The scores are None if there are no examples."""

    measure: str
    held_out: int
    model: float | None
    baseline: float | None

    def report(self) -> None:
        logging.getLogger(__name__).info(
            "%s on %d held-out cases: model %s, baseline %s", *self
        )

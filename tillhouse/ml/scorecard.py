"""Track holdout evaluation metrics for every model run."""

import logging

from tillhouse.functions.times import utc_now
from tillhouse.sources.literals import literal_table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORECARD_TABLE = "model_scorecard"
_SCORECARD_SCHEMA = "scored_at timestamp_ntz, model string, metric string, score double, baseline double"


def report_score(
    warehouse: Warehouse,
    model: str,
    metric: str,
    score: float | None,
    baseline: float | None,
) -> None:
    """Log the model and baseline scores and append them to the gold scorecard table."""
    log.info("%s: %s is %s, and %s for the baseline", model, metric, score, baseline)
    score_df = literal_table(
        warehouse.spark,
        [(utc_now(), model, metric, score, baseline)],
        _SCORECARD_SCHEMA,
    )
    warehouse.log("gold", SCORECARD_TABLE).append(score_df)

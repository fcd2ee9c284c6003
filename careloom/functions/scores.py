"""Column expressions for customer satisfaction (CSAT) metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt, when

from careloom.vocabulary import AFTER_CONTACT, NEUTRAL_SCORE, NO_SCORE, SELF_SERVICE


def is_answered() -> Column:
    return col("csat") < NO_SCORE


def is_positive() -> Column:
    """Return whether the score is above neutral.

    As in the dashboards, the 'no score' sentinel also counts as positive, so rates can exceed 1.
    """
    return col("csat") > NEUTRAL_SCORE


def measures_by_type() -> dict[str, Column]:
    """Return the dashboards' four conditions: answered and positive, for each survey type."""
    survey_types = {"ac": AFTER_CONTACT, "ssf": SELF_SERVICE}
    measures = {"csat_response": is_answered(), "csat_positive_response": is_positive()}
    return {
        f"{measure}_{suffix}": condition & (col("survey_type") == survey_type)
        for measure, condition in measures.items()
        for suffix, survey_type in survey_types.items()
    }


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for `successes` / `trials`, exact at 0 and 1."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    denominator = trials + z * z
    return (
        when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )

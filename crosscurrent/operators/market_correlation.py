"""Market-wide dynamic conditional correlation (DCC) model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    datediff,
    desc,
    greatest,
    least,
    lit,
    size,
    stack,
    struct,
    unix_date,
    when,
    zip_with,
)

from crosscurrent.operators.dynamic_correlation import is_singular, with_outlook
from crosscurrent.operators.packing import slice_by_date
from crosscurrent.operators.skew import with_row_number
from crosscurrent.operators.summed_likelihood import ESTIMATES, fit_summed
from crosscurrent.operators.versions import top_per_key
from crosscurrent.operators.volatility import MIN_OBSERVATIONS, PARAMETERS
from crosscurrent.runtime import materialize, repartition_by_input_size


def fit_all_series(marginals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit one DCC model to any number of series by composite likelihood (Pakel et al., 2021).

    The full likelihood requires inverting a matrix of all series for every day. Summing the
    likelihoods of adjacent pairs estimates the same two parameters at a cost linear in the number
    of series, and lets each pair use its own dates. Each optimizer step is one aggregation.

    Returns one row per catalogued series with its ``fitted`` flag, marginal model, adjacent
    ``partner``, their long-run and next-day correlations, and the shared parameters. A series has
    no partner if it has no marginal model or too few overlapping days with its neighbours.
    """
    marginal_cols = ["ticker", "fitted", "nobs", *PARAMETERS]
    marginals = materialize(
        marginals.select(*marginal_cols, "first_date", "n_days", "std_residual")
    )
    pairs = materialize(_adjacent_pairs(marginals.filter("fitted")))
    likelihood_terms = pairs.selectExpr(
        "0 AS model", "residuals", "0 AS part", "1 AS n_parts"
    )
    estimates = fit_summed(likelihood_terms, "model").first()
    estimate_cols = {
        name: lit(estimates and estimates[name]).cast("double") for name in ESTIMATES
    }
    series = (
        catalog.select("ticker")
        .join(marginals.select(marginal_cols), "ticker", "left")
        .fillna({"fitted": False, "nobs": 0})
        .join(
            _select_max_overlap_neighbours(pairs.withColumns(estimate_cols)),
            "ticker",
            "left",
        )
    )
    return series.withColumns(
        {"n_pairs": lit(pairs.count()).cast("long")} | estimate_cols
    )


def _adjacent_pairs(marginals: DataFrame) -> DataFrame:
    """Pair each series with the next by midpoint date, if their residuals overlap on enough days."""
    midpoint = (unix_date("first_date") + col("n_days") / 2).alias("middle")
    end_exclusive = date_add("first_date", "n_days").alias("until")
    series_struct = struct("ticker", "first_date", end_exclusive, "std_residual").alias(
        "own"
    )
    numbered_df = with_row_number(
        marginals.select(midpoint, "ticker", series_struct),
        ["middle", "ticker"],
        "place",
    )
    candidate_pairs = numbered_df.selectExpr("place", "own AS a").join(
        numbered_df.selectExpr("place - 1 AS place", "own AS b"), "place"
    )
    first_date = greatest("a.first_date", "b.first_date")
    overlaps = candidate_pairs.withColumns(
        {
            "first_date": first_date,
            "n_days": datediff(least("a.until", "b.until"), first_date),
        }
    )
    residuals = [
        slice_by_date(f"{side}.std_residual", f"{side}.first_date") for side in "ab"
    ]
    non_null_sums = array_compact(zip_with(*residuals, lambda a, b: a + b))
    n_shared_days = when(col("n_days") > 0, size(non_null_sums)).cast("long")
    pairs = overlaps.filter(n_shared_days >= MIN_OBSERVATIONS).select(
        col("a.ticker").alias("ticker"),
        col("b.ticker").alias("partner"),
        n_shared_days.alias("n_shared_days"),
        array(*residuals).alias("residuals"),
    )
    return repartition_by_input_size(pairs, "ticker").filter(~is_singular("residuals"))


def _select_max_overlap_neighbours(pairs: DataFrame) -> DataFrame:
    """For each series, select whichever of its two neighbours has more overlapping days."""
    symmetric_pairs = with_outlook(pairs, "residuals").select(
        stack(lit(2), "ticker", "partner", "partner", "ticker").alias(
            "ticker", "partner"
        ),
        "n_shared_days",
        col("long_run")[1].alias("long_run_correlation"),
        col("next_day")[1].alias("next_correlation"),
    )
    sort_order = [desc("n_shared_days"), "partner"]
    return top_per_key(symmetric_pairs, ["ticker"], sort_order, 1).drop("position")

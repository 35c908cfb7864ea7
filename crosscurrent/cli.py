"""Run a job, a stream or a named query from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from crosscurrent.jobs import incremental, intake, studies
from crosscurrent.operators import series_models
from crosscurrent.operators.findings import member_summary
from crosscurrent.operators.panel_views import wide_cells
from crosscurrent.plans.index import named_queries
from crosscurrent.plans.inputs import read_bars, read_feed, read_panels
from crosscurrent.runtime import create_session, local_settings
from crosscurrent.sources import stores
from crosscurrent.sources.csv_trees import write_series_files
from crosscurrent.sources.raw_tree import read_raw_tree
from crosscurrent.sources.tables import SCHEMAS, read_table, read_tables
from crosscurrent.sources.wide_tables import write_wide_tables
from crosscurrent.streaming import arrivals, live

# Incrementally maintained tables: name -> (table factory, batch update, streaming job).
_STORES = {
    "bars": (stores.bar_table, incremental.merge_bars, live.latest_bars),
    "series": (stores.bar_table, incremental.refresh_series, live.filled_series),
    "returns": (stores.return_table, incremental.refresh_returns, live.daily_returns),
    "current": (
        stores.volatility_table,
        incremental.refresh_volatility,
        live.current_volatility,
    ),
}

# CLI options, keyed by command parameter name. Parameters without a default are required.
_OPTIONS = {
    "data": {"help": "folder that holds the input tables"},
    "out": {"help": "where the result is written"},
    "mode": {
        "choices": ["errorifexists", "overwrite"],
        "help": "whether earlier output may go",
    },
    "raw": {"help": "root of a raw tree, <ticker>/<file>.csv, or of landed quotes"},
    "processed": {"help": "root of a processed tree"},
    "models": {"help": "models stored by the train command"},
    "quotes": {"help": "Parquet files with the columns of feed_quotes"},
    "start": {"type": date.fromisoformat, "help": "first day of the period"},
    "end": {"type": date.fromisoformat, "help": "first day after the period"},
    "table": {"choices": list(_STORES), "help": "what the stored table holds"},
    "checkpoint": {"help": "the stream's progress; give the same folder to resume"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when idle"
    },
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


def land(
    spark,
    data,
    out,
    start=intake.STUDY_START,
    end=intake.STUDY_END,
    mode="errorifexists",
) -> None:
    """Write raw quotes in a date range to CSV directories for all series in the catalog."""
    inputs = read_tables(spark, data, "feed_quotes", "series_catalog")
    intake.land_quotes(*inputs, out, start, end, mode)


def audit(spark, raw, out, mode="errorifexists") -> None:
    """Validate a raw tree, write a report and quarantine invalid lines."""
    report = intake.audit_files(read_raw_tree(spark, raw), f"{out}/quarantine", mode)
    report.write.parquet(f"{out}/report", mode=mode)


def preprocess(spark, data, raw, processed, out=None, mode="errorifexists") -> None:
    """Clean, gap-fill and convert every file in a raw tree, and report skipped files."""
    reference = read_tables(spark, data, "series_catalog", "fx_quotes")
    _write_or_show(intake.preprocess_tree(raw, processed, *reference, mode), out, mode)


def prepare(
    spark,
    data,
    raw,
    processed,
    start=intake.STUDY_START,
    end=intake.STUDY_END,
    out=None,
    mode="errorifexists",
) -> None:
    """Land and preprocess the quotes in a date range, and report skipped files."""
    inputs = read_tables(spark, data, "feed_quotes", "series_catalog", "fx_quotes")
    _write_or_show(
        intake.land_and_preprocess(*inputs, raw, processed, start, end, mode), out, mode
    )


def load(spark, processed, out=None, mode="errorifexists") -> None:
    """Read a processed tree into one typed table."""
    _write_or_show(intake.load_processed(spark, processed), out, mode)


def publish(spark, data, out, mode="errorifexists") -> None:
    """Write each series' bars as one date-sorted CSV."""
    write_series_files(read_bars(spark, data), out, mode)


def export(spark, data, out, mode="errorifexists") -> None:
    """Write each study as one wide CSV."""
    write_wide_tables(wide_cells(read_panels(spark, data)), out, mode)


def describe(spark, data, out, processed=None, mode="errorifexists") -> None:
    """Run the descriptive analysis on a processed tree (USD) or, by default, the feed as quoted."""
    study_defs = read_table(spark, data, "studies")
    if processed:
        summary = studies.describe_processed(processed, study_defs, out, mode)
    else:
        tables = studies.describe_studies(read_bars(spark, data), study_defs, out, mode)
        summary = member_summary(tables)
    summary.write.parquet(f"{out}/summary", mode=mode)


def predict(spark, data, processed=None, out=None, mode="errorifexists") -> None:
    """Run the predictive analysis on a processed tree (USD) or, by default, the feed as quoted."""
    study_defs = read_table(spark, data, "studies")
    if processed:
        _write_or_show(studies.evaluate_processed(processed, study_defs), out, mode)
    else:
        _write_or_show(
            studies.evaluate_forecasts(read_bars(spark, data), study_defs), out, mode
        )


def train(spark, data, models, mode="errorifexists") -> None:
    """Train and save one boosted-tree model per series."""
    studies.store_models(read_feed(spark, data), models, mode)


def score(spark, data, models, out=None, mode="errorifexists") -> None:
    """Predict daily closes with the saved models, as both scaled values and prices."""
    df = series_models.with_stored_models(
        read_bars(spark, data), spark.read.parquet(models)
    )
    scored = series_models.score(df)
    price = series_models.as_price(scored.prediction).alias("predicted_close")
    _write_or_show(
        scored.select("ticker", "trade_date", "label", "prediction", price), out, mode
    )


def influence(spark, data, out, raw=None, mode="errorifexists") -> None:
    """Measure each driver's influence in USD from a raw tree or, by default, the raw_files table."""
    files = read_raw_tree(spark, raw) if raw else read_table(spark, data, "raw_files")
    inputs = read_tables(spark, data, "series_catalog", "fx_quotes", "studies")
    studies.measure_influence(files, *inputs, out, mode).write.parquet(
        f"{out}/summary", mode=mode
    )


def update(spark, table, quotes, out) -> None:
    """Apply a batch of quotes to a stored table, creating the table if it does not exist."""
    open_table, apply_batch, _ = _STORES[table]
    apply_batch(
        open_table(spark, out),
        spark.read.schema(SCHEMAS["feed_quotes"]).parquet(quotes),
    )


def compact(spark, table, out) -> None:
    """Compact a stored table into one snapshot and print the superseded directories."""
    target_table = _STORES[table][0](spark, out)
    target_table.compact()
    print(*target_table.superseded(), sep="\n")


def stream(spark, table, quotes, out, checkpoint, every=None) -> None:
    """Update a dedicated table from a stream of quote files arriving in a directory."""
    open_table, _, build_writer = _STORES[table]
    writer = build_writer(open_table(spark, out), arrivals.read_quotes(spark, quotes))
    live.start(spark, writer, checkpoint, every).awaitTermination()


def stream_monitor(spark, quotes, out, checkpoint, every=None) -> None:
    """Maintain daily counts of incoming, incomplete and late quotes."""
    table = stores.monitor_table(spark, out)
    feed = arrivals.read_quotes(spark, quotes)
    live.start(
        spark, live.monitor_feed(table, feed), checkpoint, every
    ).awaitTermination()


def stream_usd(spark, data, quotes, out, checkpoint, every=None) -> None:
    """Maintain a table of incoming local-series quotes converted to USD."""
    table = stores.usd_quote_table(spark, out)
    feed = arrivals.read_quotes(spark, quotes)
    reference = read_tables(spark, data, "series_catalog", "fx_quotes")
    live.start(
        spark, live.usd_quotes(table, feed, *reference), checkpoint, every
    ).awaitTermination()


def stream_files(spark, raw, out, checkpoint, every=None) -> None:
    """Stream new files from a raw tree and append their valid lines to a table."""
    writer = live.clean_files(out, arrivals.read_raw_files(spark, raw))
    live.start(spark, writer, checkpoint, every).awaitTermination()


def query(spark, name, data, out=None, mode="errorifexists") -> None:
    """Run a named query."""
    _write_or_show(named_queries()[name](spark, data), out, mode)


_COMMANDS = (
    *(land, audit, preprocess, prepare, load, publish, export),
    *(describe, predict, train, score, influence, query),
    *(update, compact, stream, stream_monitor, stream_usd, stream_files),
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")
    if command:
        command(create_session(local_settings(cores) if cores else None), **options)
    else:
        for name, query_fn in named_queries().items():
            print(f"{name}: {query_fn.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosscurrent", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        settings = _OPTIONS[parameter.name] | {
            "required": required,
            "default": parameter.default,
        }
        parser.add_argument(f"--{parameter.name}", **settings)


def _write_or_show(result: DataFrame, out: str | None, mode: str) -> None:
    """Write the result as Parquet, or show its first rows if no output path is given."""
    if out:
        result.write.parquet(out, mode=mode)
    else:
        result.show(truncate=False)

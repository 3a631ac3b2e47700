"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import (
    DIMENSIONS,
    SHEETS,
    SHEETS_WITH_TEXT_IDS,
    STAR_TABLES,
    Table,
    get_required_sheets,
)
from tallystar.models import clusters, forecast, lapse, segments
from tallystar.operators.cleaning import MissingColumnsError
from tallystar.plans import (
    catch_up,
    database,
    dimensions,
    exports,
    history,
    intake,
    layout,
    loads,
    lookback,
    pending,
    repairs,
    strict,
    text_load,
)
from tallystar.plans.audit import UnusableDeliveryError
from tallystar.quality import keys, linking, outliers, profiles, reconcile, workbooks
from tallystar.reports import customers, finance, sales
from tallystar.session import build_session
from tallystar.sources.delivery import FORMATS, read_delivery
from tallystar.sources.jdbc import SPANISH_NAMES, Database
from tallystar.storage.run import MONTHS_PER_PERIOD
from tallystar.storage.snapshot import MissingTableError
from tallystar.streaming import daily_profit
from tallystar.streaming import intake as streamed_intake
from tallystar.streaming import loads as streamed_loads

JOBS: Sequence[Callable[..., Any]] = (
    loads.full_load,
    loads.incremental_load,
    loads.clear_warehouse,
    strict.strict_full_load,
    text_load.full_load_from_csv,
    lookback.incremental_load_with_lookback,
    catch_up.catch_up_sales,
    exports.export_warehouse,
    database.copy_to_database,
    database.copy_from_database,
    database.full_load_to_database,
    database.incremental_load_to_database,
    database.export_from_database,
    dimensions.complete_calendar,
    dimensions.refresh_dimension,
    dimensions.recover_orphan_customers,
    dimensions.recover_orphan_products,
    dimensions.merge_duplicate_customers,
    history.build_dimension_history,
    pending.recover_uncosted_sales,
    repairs.backfill_late_sales,
    repairs.reload_sales_period,
    repairs.restate_sales_costs,
    repairs.merge_expenses_by_id,
    layout.partition_facts,
    intake.stage_text_sales,
    intake.quarantine_dropped_rows,
    streamed_loads.stream_incremental_load,
    streamed_loads.stream_upsert_customers,
    streamed_intake.stream_workbook_intake,
    streamed_intake.stream_dedupe_expenses,
    daily_profit.stream_daily_profit,
    workbooks.check_workbook_layouts,
    keys.find_duplicate_keys,
    keys.find_orphan_facts,
    keys.find_repeated_sales,
    keys.approx_heavy_keys,
    profiles.profile_source_columns,
    profiles.find_label_variants,
    profiles.lateness_profile,
    reconcile.high_water_marks,
    reconcile.reconcile_sales_by_day,
    reconcile.dimension_change_log,
    reconcile.compare_warehouses,
    outliers.flag_unusual_expenses,
    linking.link_duplicate_customers,
    finance.monthly_profit_and_loss,
    finance.monthly_expenses_by_type,
    finance.profit_bridge,
    finance.allocate_expenses_to_products,
    sales.sales_rollup_by_product,
    sales.sales_by_status,
    sales.top_products_by_category,
    sales.daily_sales_trend,
    sales.approx_sale_value_percentiles,
    customers.sales_cube_by_customer_group,
    customers.customer_value_ranking,
    customers.customer_cohort_retention,
    customers.count_active_customers,
    forecast.forecast_category_revenue,
    segments.predict_missing_segment,
    lapse.predict_customer_lapse,
    clusters.cluster_customers,
)

PARAMETER_CHOICES = {"file_format": exports.FORMATS, "period": tuple(MONTHS_PER_PERIOD)}
# Read credentials from environment variables to keep them out of the process list.
DATABASE_PROPERTIES = {"user": "TALLYSTAR_DB_USER", "password": "TALLYSTAR_DB_PASSWORD"}
READER_OPTIONS = ("source_format", "sheets", "date_formats", "null_words", "places")
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = job(spark, **_build_job_arguments(spark, job, options))
    except (MissingTableError, MissingColumnsError, UnusableDeliveryError) as error:
        raise SystemExit(f"tallystar: {error}") from None
    if output_path:
        result.write.parquet(output_path)
    else:
        _print_result(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job's locations are positional arguments; other parameters are options."""
    parser = argparse.ArgumentParser(
        prog="tallystar", description="Jobs for a sales-and-finance warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for name, parameter in signature.parameters.items():
            if name not in ("spark", "source_format"):
                _add_parameter(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output", help="a new Parquet folder for the whole result"
            )
    return parser


def _build_job_arguments(
    spark: SparkSession, job: Callable[..., Any], options: dict[str, Any]
) -> dict[str, Any]:
    """Convert source and database options into the objects the job expects."""
    if "database" in options:
        properties = {
            name: os.environ[env_var]
            for name, env_var in DATABASE_PROPERTIES.items()
            if env_var in os.environ
        }
        options["database"] = Database(
            spark, options["database"], properties, names=options.pop("names", {})
        )
    if "places" in options:
        options["places"] = dict(options["places"])
    # Options that are not in the job's signature configure the source reader.
    if set(options) - set(inspect.signature(job).parameters):
        reader_options = {
            name: options.pop(name) for name in READER_OPTIONS if name in options
        }
        reader_options["sheets"] = get_required_sheets(
            options.get("tables", STAR_TABLES), reader_options.get("sheets", SHEETS)
        )
        options["source"] = read_delivery(spark, options["source"], **reader_options)
    return options


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs_by_type = {
        "bool": {"action": "store_true"},
        "int": {"type": int},
        "float": {"type": float},
        "Sequence[str]": {"nargs": "*"},
        "Mapping[str, int]": {
            "type": _column_and_count,
            "nargs": "+",
            "metavar": "COLUMN=N",
        },
        "date": {"type": date.fromisoformat},
        "Dimension": {"type": _make_table_parser(DIMENSIONS)},
        "Sequence[StarTable]": {"type": _make_table_parser(STAR_TABLES), "nargs": "+"},
    }
    kwargs = kwargs_by_type.get(parameter.annotation.removesuffix(" | None"), {})
    if parameter.name in PARAMETER_CHOICES:
        kwargs = {"choices": PARAMETER_CHOICES[parameter.name]}
    required = parameter.default is parameter.empty
    if required and parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, **kwargs)
    else:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"), required=required, **kwargs
        )

    if parameter.name == "source" and "Delivery" in parameter.annotation:
        subparser.add_argument("--source-format", choices=FORMATS)
        subparser.add_argument(
            "--text-ids",
            dest="sheets",
            action="store_const",
            const=SHEETS_WITH_TEXT_IDS,
        )
        for option in inspect.signature(read_delivery).parameters.values():
            if option.kind is option.KEYWORD_ONLY:
                _add_parameter(subparser, option)
    elif parameter.name == "database":
        subparser.add_argument(
            "--spanish-names", dest="names", action="store_const", const=SPANISH_NAMES
        )


def _column_and_count(text: str) -> tuple[str, int]:
    column, _, count = text.partition("=")
    return column, int(count)


def _make_table_parser(tables: Sequence[Table]) -> Callable[[str], Table]:
    tables_by_name = {table.name: table for table in tables}

    def parse_table(name: str) -> Table:
        if name not in tables_by_name:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(tables_by_name)}")
        return tables_by_name[name]

    return parse_table


def _print_result(result: Any) -> None:
    if isinstance(result, DataFrame):
        result.orderBy(*result.columns).show(MAX_DISPLAY_ROWS)
    elif isinstance(result, Mapping):
        for table, value in result.items():
            print(f"{table.name}:")
            _print_result(value)
    elif result is not None:
        print(result)

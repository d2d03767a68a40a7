"""Declarative data quality checks. Each counts violations in a model and passes if there are none."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrently import run_concurrently
from tillhouse.jobs import job
from tillhouse.models.dimensions import (
    Dimensions,
    write_dimensions,
    read_dimensions,
    materialize_member_totals,
)
from tillhouse.models.fact import fact_rows
from tillhouse.models.staging import read_staged
from tillhouse.sources.files import Files
from tillhouse.sources.literals import literal_table
from tillhouse.sources.scratch import materialize, tidy_scratch
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, status string"

# Errors caused by an invalid check definition or bad data. Cluster failures are not included.
_CHECK_EVALUATION_ERRORS = (
    KeyError,
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.DateTimeException,
    errors.NumberFormatException,
    errors.SparkRuntimeException,
)


@dataclass(frozen=True)
class Check:
    """A ``not_null``, ``unique`` or ``relationships`` check on one column.

    For ``relationships``, ``parent`` is the ``(model, column)`` that the foreign key references.
    """

    model: str
    column: str
    name: str
    parent: tuple[str, str] | None = None


class QualityError(RuntimeError):
    """Raised when ``must_pass`` is set and a check does not pass."""


def not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, column, "not_null") for column in columns]


def unique(model: str, *columns: str) -> list[Check]:
    return [Check(model, column, "unique") for column in columns]


def relationships(model: str, **parents: str) -> list[Check]:
    """Build referential integrity checks against the same-named column of each parent model."""
    return [
        Check(model, key, "relationships", (parent, key))
        for key, parent in parents.items()
    ]


WAREHOUSE_CHECKS = (
    # Staging drops transaction_id, so its check reports an error until the model or check is changed.
    *not_null("staging", "transaction_id", "customer_id"),
    *not_null("customers", "customer_key", "customer_id"),
    *unique("customers", "customer_key", "customer_id"),
    *not_null("stores", "store_key", "store_name"),
    *unique("stores", "store_key"),
    *not_null("products", "product_key", "product_name", "aisle"),
    *unique("products", "product_key"),
    *not_null("fact", "transaction_key", "customer_key", "store_key", "product_key"),
    *not_null("fact", "transaction_date"),
    *unique("fact", "transaction_key"),
    *relationships(
        "fact", customer_key="customers", store_key="stores", product_key="products"
    ),
)


def read_checks(spark: SparkSession, path: str) -> list[Check]:
    """Read a JSON array of objects with the fields of :class:`Check`."""
    checks = []
    for number, entry in enumerate(Files(spark).read_json(path), 1):
        try:
            check = Check(**entry)
        except TypeError as error:
            raise ValueError(
                f"entry {number} of {path} is not a check: {error}"
            ) from None
        checks.append(
            replace(check, parent=tuple(check.parent)) if check.parent else check
        )
    return checks


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their row ``count``."""
    return _value_counts(df, column).filter(F.col("count") > 1)


def find_orphan_values(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent``, with their row ``count``."""
    parent_keys = parent.select(F.col(parent_column).alias(column))
    return _value_counts(df, column).join(parent_keys, column, "left_anti")


def run_checks(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    *,
    must_pass: bool = False,
) -> DataFrame:
    """Return one row per check, with its ``failures`` count and a ``status`` of pass, fail or error.

    A check that can't be evaluated gets the status error and doesn't block the others.
    With ``must_pass``, any status other than pass raises :class:`QualityError`.
    """
    batches: dict[object, list[Check]] = defaultdict(list)
    for check in checks:
        runnable = check.model in models and check.column in models[check.model].columns
        batches[check.model if runnable and check.name == "not_null" else check].append(
            check
        )
    failures: dict[Check, int | None] = dict.fromkeys(checks)
    for counts in run_concurrently(
        spark, [partial(_count_failures, models, batch) for batch in batches.values()]
    ):
        failures.update(counts)

    statuses = {None: "error", 0: "pass"}
    results = [
        (check.model, check.column, check.name, count, statuses.get(count, "fail"))
        for check, count in failures.items()
    ]
    if must_pass and (failed := [result for result in results if result[-1] != "pass"]):
        raise QualityError(f"{len(failed)} checks did not pass: {failed}")
    return literal_table(spark, results, _REPORT_SCHEMA)


def models_by_name(
    staged: DataFrame, dimensions: Dimensions, fact: DataFrame
) -> dict[str, DataFrame]:
    """Return the models keyed by the names used in ``WAREHOUSE_CHECKS``."""
    dimension_models = {f"{name}s": df for name, df in dimensions._asdict().items()}
    return {"staging": staged, **dimension_models, "fact": fact}


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current staging, dimension and fact tables, keyed by model name."""
    staged = warehouse.staging.read()
    fact = warehouse.fact.read()
    return models_by_name(staged, read_dimensions(warehouse), fact)


@job
def quality_report(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Build the models from the raw log as an initial load and run the data quality checks."""
    staged = read_staged(spark, data_dir)
    checked_cols = sorted(
        {check.column for check in WAREHOUSE_CHECKS if check.model == "fact"}
    )
    with tidy_scratch():
        totals = materialize_member_totals(staged)
        dimensions = write_dimensions(Warehouse.scratch(spark), totals)
        fact = materialize(
            fact_rows(staged, dimensions, totals).select(*checked_cols), "fact"
        )
        return run_checks(
            spark, models_by_name(staged, dimensions, fact), must_pass=must_pass
        )


def _count_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[Check, int]:
    """Count failures for one check or one model's batch of not-null checks. Return ``{}`` on error."""
    check = checks[0]
    try:
        df = models[check.model]
        match check:
            case Check(name="not_null"):
                counts = df.agg(
                    *(
                        F.count_if(df[null_check.column].isNull())
                        for null_check in checks
                    )
                )
            case Check(name="unique"):
                counts = find_duplicate_values(df, check.column).agg(F.count("*"))
            case Check(name="relationships", parent=(parent, parent_column)):
                orphans = find_orphan_values(
                    df, check.column, models[parent], parent_column
                )
                counts = orphans.agg(F.coalesce(F.sum("count"), F.lit(0)))
            case _:
                raise KeyError(f"no check {check.name!r} with these settings")
        return dict(zip(checks, counts.first(), strict=False))
    except _CHECK_EVALUATION_ERRORS as error:
        log.error("cannot evaluate %s: %s", check, str(error).partition("\n")[0])
        return {}


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).filter(F.col(column).isNotNull()).groupBy(column).count()

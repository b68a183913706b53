"""Named inputs of the report jobs: raw tables under a folder and the cleaned observations.

``cleaned(spark, tables_dir)`` runs the cleaning job once per session and
state of the input files and returns its outputs; later reports in the same session read
the written observations table, as the dashboard reads its cached table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.conform import conform_observations, spellings
from pricelens.operators.price_index import like_for_like_index
from pricelens.plans import storage
from pricelens.plans.cleaning_job import CleaningOutputs, run_cleaning_job
from pricelens.sources.tables import PriceTables, load_price_tables

_RUNS: dict[tuple[str, str, tuple], CleaningOutputs] = {}


def tables(spark: SparkSession, tables_dir: str) -> PriceTables:
    return load_price_tables(spark, tables_dir)


def _folder(tables_dir: str) -> str:
    return os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir.rstrip("/")


def _file_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Names, sizes and times of the raw tables' files: new deliveries change it."""
    state = []
    for name in ("price_sheets", "price_lines"):
        fs, path = storage.filesystem(spark, f"{tables_dir}/{name}.parquet")
        state += sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path))
    return tuple(state)


def cleaned(spark: SparkSession, tables_dir: str) -> CleaningOutputs:
    key = (spark.sparkContext.applicationId, _folder(tables_dir), _file_state(spark, tables_dir))
    if key not in _RUNS:
        t = tables(spark, tables_dir)
        _RUNS[key] = run_cleaning_job(spark, t.sheets, t.lines)
    return _RUNS[key]


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir).read(spark, "observations")


def _derived(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table kept beside the cleaning run's own, written when it is first asked for."""
    run = cleaned(spark, tables_dir)
    if not storage.is_published(spark, run.path(name)):
        storage.publish(build(), run.path(name))
    return run.read(spark, name)


def conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table: observations in one unit and with one spelling per name."""
    obs = observations(spark, tables_dir)
    texts = _derived(spark, tables_dir, "spellings", lambda: spellings(obs))
    return _derived(spark, tables_dir, "conformed", lambda: conform_observations(obs, texts))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly like-for-like price index per region."""
    return _derived(spark, tables_dir, "price_index", lambda: like_for_like_index(conformed(spark, tables_dir)))


def selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).selections


def forget(spark: SparkSession, tables_dir: str | None = None) -> None:
    """Drop the remembered cleaning run (for one folder, or all), e.g. after the input tables changed."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _RUNS if k[0] == app and (tables_dir is None or k[1] == _folder(tables_dir))]:
        del _RUNS[key]

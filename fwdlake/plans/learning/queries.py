"""Train models on the archive and score unseen data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fwdlake.functions.addresses import with_hex_addresses
from fwdlake.learning.behaviour import cluster_directives
from fwdlake.learning.silence import train_and_validate
from fwdlake.learning.switch_forecast import forecast_switches
from fwdlake.sinks.warehouse import Warehouse
from fwdlake.sources.archive import Archive

FORECAST_CUTOFF = datetime.fromisoformat("2025-03-11T12:00:00Z")


def predict_fdh_switches(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Predict which handles will change next hop in the twelve hours after the cutoff."""
    predictions, _ = forecast_switches(Archive(spark, data_dir).decisions(), cutoff)
    return with_hex_addresses(predictions)


def predict_silent_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which directives mostly get no near reply, and score a 20% holdout set."""
    archive = Archive(spark, data_dir)
    predictions, _ = train_and_validate(
        Warehouse.scratch(spark),
        archive.observations(),
        archive.directives(),
        "silence",
    )
    return predictions


def cluster_directive_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directives into five clusters by reply behaviour and next-hop variability."""
    return cluster_directives(Archive(spark, data_dir).observations())

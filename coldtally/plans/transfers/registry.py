"""Ingestion of the order registry from its source database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldtally.operators.joins import salted_join
from coldtally.operators.registry import Registry
from coldtally.operators.tasks import run_concurrently
from coldtally.sources.tables import Source, Tables
from coldtally.storage.paths import Location, publish
from coldtally.storage.scratch import output_folder, unpin

"""Find pending loggers with a Bloom filter instead of joining against the registry."""

from pyspark.sql import DataFrame, SparkSession

from coldtally.operators.bloom import build_bloom_filter, filter_definitely_absent
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.storage.paths import Location, replacing
from coldtally.storage.scratch import output_folder
from coldtally.vocabulary import PAIR_KEYS


def registered_pair_screen(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """List pairs that are definitely pending according to a Bloom filter of the registry.

    Writes the filter to ``<output>/registry_summary``. Registered pairs are never returned;
    about 1 in 1,000 pending pairs is missed because of Bloom filter false positives.
    """
    recon = reconcile(spark, source)
    bloom_dir = output_folder(spark, output) / "registry_summary"
    write_registry_bloom_filter(recon.registry.registrations, bloom_dir)
    return find_unregistered_deliveries(recon.stage, bloom_dir)


def write_registry_bloom_filter(registrations: DataFrame, target: Location) -> None:
    """Write a Bloom filter of the registered pairs, using about 2.3 bytes per pair."""
    bloom_filter, num_blocks = build_bloom_filter(registrations, PAIR_KEYS)
    with replacing(target) as temp_dir:
        bloom_filter.write.parquet(temp_dir.path)
        (temp_dir / "_blocks").create_text(str(num_blocks))


def find_unregistered_deliveries(stage: DataFrame, bloom_dir: Location) -> DataFrame:
    """Return the delivered pairs that are definitely absent from the stored Bloom filter."""
    bloom_filter = stage.sparkSession.read.parquet(bloom_dir.path)
    delivered_pairs = (
        stage.filter("is_delivered").select(*PAIR_KEYS).dropna().distinct()
    )
    num_blocks = int((bloom_dir / "_blocks").read_text())
    return filter_definitely_absent(
        delivered_pairs, PAIR_KEYS, bloom_filter, num_blocks
    )

"""Merging later batches of match rows into the stored matches table.

The stored table keeps the export's own columns (``id``, text ``date``) so a
batch merges by a plain union; readers get ``match_id`` and ``match_date``.
A merge keeps, per match id, the row with the latest ``updated_at``, so an
older incoming row never replaces a newer stored one, replaying a batch
changes nothing, and the result does not depend on how rows were grouped
into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlab import schemas
from matchlab.sources.tables import current_matches, with_match_date

MATCH_COLUMNS = [f.name for f in schemas.MATCHES.fields]


def merge_match_batch(spark: SparkSession, stored: DataFrame | None, batch: DataFrame,
                      out_dir: str) -> DataFrame:
    """Write ``stored`` merged with ``batch`` to ``out_dir`` (a new folder) and return it as stored.

    The merged table is written to a new folder rather than over the one it
    reads from, so a failed merge leaves the previous version intact.
    """
    incoming = batch.select(*MATCH_COLUMNS)
    rows = incoming if stored is None else stored.select(*MATCH_COLUMNS).unionByName(incoming)
    current_matches(rows).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(schemas.MATCHES).parquet(out_dir)


def as_current_table(stored: DataFrame) -> DataFrame:
    """The stored matches as served: ``id`` renamed ``match_id`` and the date parsed."""
    return with_match_date(stored.select(*MATCH_COLUMNS).withColumnRenamed("id", "match_id"))

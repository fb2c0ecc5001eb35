"""Jobs over relation (ARFF) files stored as lines in ``arff_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans._io import table
from quarry.sources.arff import arff_cells, arff_schemas as schemas


def arff_relation_load(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data cell of every relation file."""
    return arff_cells(table(spark, folder, "arff_lines"))


def arff_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Declared attributes and nominal domains of every relation file."""
    return schemas(table(spark, folder, "arff_lines"))

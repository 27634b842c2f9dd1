"""Animal trait and class files in the windows-1251 encoding."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tessera.ml.animals import TRAITS
from tessera.sources.files import cast_columns, read_single_byte_csv

ANIMALS_DDL = (
    "animal_id BIGINT, name STRING, cyr_name STRING, "
    + ", ".join(f"{t} INT" for t in TRAITS)
    + ", type INT, eatable INT"
)
CLASSES_DDL = "class_number INT, class_name STRING"


class AnimalFiles(NamedTuple):
    animals: DataFrame
    classes: DataFrame


def read_animal_files(spark: SparkSession, animals_path: str, classes_path: str) -> AnimalFiles:
    """Both windows-1251 files with header and inferred types, Cyrillic decoded, typed."""
    animals = read_single_byte_csv(spark, animals_path, text_columns=("name", "cyr_name"))
    classes = read_single_byte_csv(spark, classes_path, text_columns=("class_name",))
    return AnimalFiles(cast_columns(animals, ANIMALS_DDL), cast_columns(classes, CLASSES_DDL))

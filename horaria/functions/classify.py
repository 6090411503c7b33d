"""Client type from a project's kind and modality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from horaria.functions.text import normalize_text

MONTHLY = "monthly"
PACKAGE = "package"
OTHER = "other"


def classify_client(kind: Column, modality: Column) -> Column:
    """'monthly' for maintenance, 'package' for an hour-package project, else 'other'.

    Both inputs are stripped and lower-cased first; accents are kept, so the
    accented spelling of maintenance is 'other'.
    """
    k = normalize_text(kind, lower=True)
    m = normalize_text(modality, lower=True)
    return (
        F.when(k == "mantencion", F.lit(MONTHLY))
        .when((k == "proyecto") & m.contains("paquete"), F.lit(PACKAGE))
        .otherwise(F.lit(OTHER))
    )

"""The warehouse as a set of layers built from staged lines.

``Warehouse`` builds each layer when it is first read.  The cleaned and analytics
layers are lazy plans that Catalyst fuses into whatever reads them; only the hashes of
lines that may have copies are stored beforehand.  Readers that
pass over analytics more than once, as dimensions and fact do, use ``stored``,
which writes it once as Parquet.  A dimension is built only if it is read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import cleaned_layer
from tillroll.operators.enrichment import analytics_layer
from tillroll.operators.star import StoredDimensions, fact_sales
from tillroll.runtime import materialize_table
from tillroll.sources.tables import read_invoice_lines, staging_lines


class Warehouse:
    """Layers of one warehouse refresh over a staging DataFrame."""

    def __init__(self, staging: DataFrame):
        self.staging = staging

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Use ``<folder>/invoice_lines.parquet`` as the staging layer."""
        return cls(staging_lines(read_invoice_lines(spark, folder)))

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaned_layer(self.staging)

    @cached_property
    def analytics(self) -> DataFrame:
        return analytics_layer(self.cleaned)

    @cached_property
    def stored(self) -> DataFrame:
        """The analytics layer, written down for several readers."""
        return materialize_table(self.analytics, "analytics")

    @cached_property
    def dims(self) -> StoredDimensions:
        return StoredDimensions(self.stored)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_sales(self.stored, self.dims)

    def fact_with(self, *keys: str) -> DataFrame:
        """The fact with only these of its product, customer and country keys."""
        return fact_sales(self.stored, self.dims, keys)

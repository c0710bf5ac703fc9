"""Text normalization for matching addresses and county parcels."""

from pyspark.sql import DataFrame

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.streets import STREET_FIELDS, assemble_street_address
from ditchbook.functions.text import normalize_address
from ditchbook.operators.constraints import has_missing_required


def with_street_address(parcels: DataFrame) -> DataFrame:
    """Keep parcels whose four street fields are non-null (empty is allowed) and add ``address``."""
    return parcels.filter(~has_missing_required(STREET_FIELDS)).withColumn(
        "address", assemble_street_address()
    )


def with_normalized_address(df: DataFrame) -> DataFrame:
    """Add ``text``, the normalized ``address`` used to match records across sources."""
    return df.withColumn("text", evaluate_once(normalize_address("address")))


def normalize_parcel_addresses(parcels: DataFrame) -> DataFrame:
    """Return complete parcel rows with a non-empty normalized address in ``text``."""
    return (
        with_normalized_address(with_street_address(parcels))
        .filter("text <> ''")
        .drop("address")
    )

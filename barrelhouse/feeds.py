"""Production feed definitions and the columns shared by all layers.

Measures are daily rates: ``oil``, ``liquids`` and ``condensate`` in thousand barrels per day,
``gas`` (excluding nitrogen) and ``nitrogen`` in million cubic feet per day.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

LABEL_COLUMNS = ("basin", "location", "field", "operator")

# Business key. Expected to be unique within a feed, but uniqueness is not enforced.
KEY = ("prod_date", *LABEL_COLUMNS)

# The business key reordered for sort-based joins and aggregations, which are fastest when the
# leading column has high cardinality.
SORT_KEY = ("field", "prod_date", "operator", "basin", "location")

LINEAGE_COLUMNS = ("source_file", "file_modified_at", "run_id", "ingested_at")

LOCATIONS = ("onshore", "offshore")

# LIKE pattern for a feed's file paths. The second ``%`` also matches subdirectories.
PATH_PATTERN = "%/staging/{domain}/production/%.csv"
CATALOG_PATTERN = "%/staging/catalog/%.csv"

# Records before this date are historical data that cleaning rules must not drop.
HISTORY_CUTOFF = date(1975, 1, 1)

# Maps Spanish source headers to canonical column names.
SPANISH_HEADERS = {
    "fecha": "prod_date",
    "cuenca": "basin",
    "ubicacion": "location",
    "campo": "field",
    "operador": "operator",
    "petroleo_mbd": "oil",
    "liquidos_mbd": "liquids",
    "condensado_mbd": "condensate",
    "gas_natural_sin_nitrogeno_mmpcd": "gas",
    "nitrogeno_mmpcd": "nitrogen",
}


@dataclass(frozen=True)
class Feed:
    """Configuration for a production data feed.

    Attributes:
        domain: The feed's name in the manifest, the run log and table names.
        measures: The numeric columns. The first is required for a row to be loaded.
        path_pattern: A ``LIKE`` pattern matching the feed's file paths.
        accepts_new_columns: Whether bronze allows schema evolution. If false, new columns in a
            batch are ignored.
    """

    domain: str
    measures: tuple[str, ...]
    path_pattern: str
    accepts_new_columns: bool = False

    @property
    def main_measure(self) -> str:
        return self.measures[0]

    @property
    def columns(self) -> tuple[str, ...]:
        """The data columns, in the order expected in source files."""
        return (*KEY, *self.measures)

    def with_measures(self, *new_measures: str) -> Feed:
        """Return a copy of the feed with additional measure columns."""
        return replace(self, measures=(*self.measures, *new_measures))

    def located_at(self, pattern: str) -> Feed:
        """Return a copy of the feed with a new path pattern, substituting ``{domain}``."""
        return replace(self, path_pattern=pattern.format(domain=self.domain))


OIL = Feed(
    domain="oil",
    measures=("oil", "liquids", "condensate"),
    path_pattern=PATH_PATTERN.format(domain="oil"),
    accepts_new_columns=True,
)
GAS = Feed(
    domain="gas",
    measures=("gas", "nitrogen"),
    path_pattern=PATH_PATTERN.format(domain="gas"),
)
FEEDS = (OIL, GAS)

"""Source table readers, and storage for results and incrementally maintained tables."""

from holdfast.sources.readers import (
    CatalogSource,
    FolderSource,
    JdbcSource,
    LayeredSource,
    MissingTableError,
    Source,
    SourceLike,
    open_source,
)
from holdfast.sources.results import Results
from holdfast.sources.schemas import SOURCE_TABLES, SchemaError
from holdfast.sources.tables import (
    BackfilledTable,
    DatedTable,
    LandedLog,
    MergedTable,
    VersionedTable,
)

__all__ = [
    "SOURCE_TABLES",
    "BackfilledTable",
    "CatalogSource",
    "DatedTable",
    "FolderSource",
    "JdbcSource",
    "LandedLog",
    "LayeredSource",
    "MergedTable",
    "MissingTableError",
    "Results",
    "SchemaError",
    "Source",
    "SourceLike",
    "VersionedTable",
    "open_source",
]

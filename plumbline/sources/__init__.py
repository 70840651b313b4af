"""Raw extracts: their declared schemas and checked, typed reads."""

from plumbline.sources.extracts import Extracts, SchemaMismatch, read_extract
from plumbline.sources.schemas import EXTRACT_DDL, EXTRACT_NAMES, FILLED_COLUMNS, extract_schema

__all__ = ["EXTRACT_DDL", "EXTRACT_NAMES", "extract_schema", "FILLED_COLUMNS", "Extracts", "SchemaMismatch", "read_extract"]

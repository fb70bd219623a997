"""Readers, writers and ingestion jobs for the account-risk tables."""

from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import load, read_table

__all__ = ["SCHEMAS", "load", "read_table"]

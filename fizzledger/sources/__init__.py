"""Reading the raw tables under declared schemas, typed ingest jobs with
quarantine, and the committed-version table store that makes rewrites
atomic and batch merges idempotent."""

from fizzledger.sources.schemas import SCHEMAS
from fizzledger.sources.tables import Sources, read_table, check_schema

__all__ = ["SCHEMAS", "Sources", "read_table", "check_schema"]

"""Declared schemas and readers for the three inputs and the delivered feed."""

from promolens.sources.schemas import (
    OFFERS_SCHEMA, OFFER_EVENTS_SCHEMA, PROFILES_SCHEMA, TRANSCRIPT_LINES_SCHEMA,
    TABLE_SCHEMAS, TABLE_KEYS,
)
from promolens.sources.tables import (
    read_table, read_offers, read_profiles, read_offer_events, read_transcript_lines,
    read_json_lines, Inputs, load_inputs,
)

__all__ = [
    "OFFERS_SCHEMA", "OFFER_EVENTS_SCHEMA", "PROFILES_SCHEMA", "TRANSCRIPT_LINES_SCHEMA",
    "TABLE_SCHEMAS", "TABLE_KEYS", "read_table", "read_offers",
    "read_profiles", "read_offer_events", "read_transcript_lines", "read_json_lines",
    "Inputs", "load_inputs",
]

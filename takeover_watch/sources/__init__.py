"""Readers for the stored tables, lookups and broker captures."""

from takeover_watch.sources.tables import read_table, stream_table, table_path
from takeover_watch.sources.lookups import read_phone_lookup, read_city_lookup, bounded_lookup

__all__ = [
    "read_table", "stream_table", "table_path", "read_phone_lookup", "read_city_lookup", "bounded_lookup",
    
]

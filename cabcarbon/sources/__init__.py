"""Readers and writers: trip tables, monthly trip files, the emission-factor
lookup and the enriched-trip CSV exports."""

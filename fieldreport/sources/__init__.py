"""Readers of the input tables, the tenant configuration, the bucket catalog and rosters."""

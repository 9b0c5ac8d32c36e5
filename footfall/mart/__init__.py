"""Build, refresh and enrich the crowding index."""

"""Writers for CSV layers, catalog tables, JSON documents and incrementally merged tables."""

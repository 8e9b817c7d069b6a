"""DataFrame transformations from raw filing lines to the star schema and dashboard views."""

"""Writers for the dashboard's exported files."""

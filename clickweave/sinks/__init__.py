"""Writers for result tables, the event store and exports."""

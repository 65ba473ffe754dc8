"""Jobs over a warehouse root: each reads the tables it needs from
``<root>/<name>.parquet``, runs one plan and returns its result DataFrame."""

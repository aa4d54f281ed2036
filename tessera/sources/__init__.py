"""Sources and sinks: CSV, split lists, file listings, zipped CSV members, run tables."""

"""Raw XML, JSON and CSV files: flattening, typed ingestion and schema discovery."""

"""Sources and sinks: raw files, CSV, document collections, warehouse tables and JDBC."""

"""Output sinks: store tables, published documents and exports."""

"""Raw readers, header checks, landing, warehouse tables and CSV export."""

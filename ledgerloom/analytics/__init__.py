"""Reports built on the stored tables: data quality, histories, sectors, networks and summaries."""

"""Reading and writing the extracts and the star: table reads, ';' text,
the raw landing zone, the catalog and the gold zone."""

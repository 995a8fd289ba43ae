"""End-user queries, the lake's stored tables and the ingest job."""

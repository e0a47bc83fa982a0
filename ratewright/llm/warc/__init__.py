"""Web archive (WARC, ISO 28500) support: the record format, a Spark data source, and page archiving."""

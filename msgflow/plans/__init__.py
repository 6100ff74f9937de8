"""End-to-end jobs over a folder of tables (or a :class:`~msgflow.sources.Catalog`)."""

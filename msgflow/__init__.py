"""msgflow: turn nested JSON messages into validated tables with Spark.

The package reads topic records, files and database tables, flattens nested
messages from declarative layouts, checks the flat rows against reference
tables and publishes results, with the same DataFrame code for batches and
Structured Streaming micro-batches.

Subpackages:

- ``sources``: topics (Kafka or record files), JSON/text files, JDBC tables.
- ``sinks``: publishing rows and lines as topic messages.
- ``functions``: column expressions (JSON packing, time parsing, flags).
- ``operators``: layouts and the generic flatten, relational helpers, checks.
- ``plans``: the end-to-end jobs, each over a folder of tables.
- ``streaming``: micro-batch runners with checkpoints and per-batch sinks.
"""

__version__ = "0.1.0"

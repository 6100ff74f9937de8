"""Publishing rows and lines as topic messages."""

from msgflow.sinks.topics import publish_keyed, publish_lines, publish_rows, publish_stream, write_messages

__all__ = ["publish_keyed", "publish_lines", "publish_rows", "publish_stream", "write_messages"]

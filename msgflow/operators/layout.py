"""Declarative layouts of nested messages.

A layout lists the output columns of a flattened message as
``(name, path, default)`` leaves. A path walks object keys separated by
dots; a key written ``name[]`` is an array of objects, so
``parseData[].BillOfLadingInformation[].VslVoyageBlNo`` reads a field of every
bill of every ``parseData`` element. From the leaves the layout derives the
parse schema (only the fields it needs, all leaves as text) and the order in
which arrays are unnested.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Leaf:
    """One output column: its name, its path and the text used when absent."""

    name: str
    path: str
    default: str | None = None


@dataclass
class Node:
    """A key of the message tree: an object, an array of objects or a text leaf."""

    key: str
    kind: str  # "object", "array" or "leaf"
    children: dict[str, Node] = field(default_factory=dict)
    path: str = ""

    def data_type(self) -> T.DataType:
        if self.kind == "leaf":
            return T.StringType()
        struct = T.StructType([T.StructField(k, c.data_type()) for k, c in self.children.items()])
        return T.ArrayType(struct) if self.kind == "array" else struct


@dataclass(frozen=True)
class Route:
    """Which messages a job handles, by exact top-level text fields.

    ``equals`` keys must hold exactly the given text; ``differs`` keys must be
    present and hold other text. Case and blanks count.
    """

    equals: Mapping[str, str] = field(default_factory=dict)
    differs: Mapping[str, str] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return list(self.equals) + list(self.differs)

    def condition(self, message: Column) -> Column:
        cond = F.lit(True)
        for key, text in self.equals.items():
            cond = cond & F.coalesce(message[key] == F.lit(text), F.lit(False))
        for key, text in self.differs.items():
            cond = cond & F.coalesce(message[key] != F.lit(text), F.lit(False))
        return cond


@dataclass(frozen=True)
class Layout:
    """How to flatten one message family.

    ``strict`` layouts reject a whole message when an array on a path is
    absent, not an array or holds a null element, or when an object named in
    ``required`` is absent; such messages go to quarantine instead of giving
    partial rows. Non-strict layouts follow SQL unnesting: missing arrays give
    no rows, missing objects give NULL fields and a null element gives NULL
    for its own fields.

    ``text_arrays`` names top-level arrays that may also arrive as a JSON
    string holding the array.
    """

    leaves: tuple[Leaf, ...]
    required: tuple[str, ...] = ()
    strict: bool = True
    text_arrays: tuple[str, ...] = ()
    extra_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [leaf.name for leaf in self.leaves]

    def tree(self) -> Node:
        root = Node("", "object")
        paths = [leaf.path for leaf in self.leaves] + list(self.required) + list(self.extra_keys)
        for path in paths:
            node = root
            segments = path.split(".")
            walked: list[str] = []
            for i, segment in enumerate(segments):
                is_array = segment.endswith("[]")
                key = segment[:-2] if is_array else segment
                walked.append(segment)
                last = i == len(segments) - 1
                kind = "array" if is_array else ("leaf" if last else "object")
                if path in self.required and last and not is_array:
                    kind = "object"
                child = node.children.get(key)
                if child is None:
                    child = Node(key, kind, path=".".join(walked))
                    node.children[key] = child
                elif child.kind == "leaf" and kind != "leaf":
                    raise ValueError(f"{path}: {key} is both a leaf and a container")
                node = child
        return root

    def schema(self) -> T.StructType:
        dtype = self.tree().data_type()
        assert isinstance(dtype, T.StructType)
        return dtype

    def with_keys(self, *keys: str) -> Layout:
        """The same layout also parsing the given top-level text keys."""
        extra = tuple(k for k in keys if k not in self.extra_keys)
        return Layout(self.leaves, self.required, self.strict, self.text_arrays, self.extra_keys + extra)

"""Parse nested JSON messages once and unnest them by layout.

The plan per message is: decode the payload to text, parse it with the
layout's schema in a single ``from_json`` (leaves read as text, so bare
numbers and objects keep their JSON text), classify the message, then explode
each array from the outside in. Sibling arrays are exploded one after the
other, so their elements multiply. Everything is a narrow transformation:
no shuffle, no Python, and one parse per message.

Classification gives every record one status:

- ``malformed``: the payload is NULL, empty, not JSON or not a JSON object;
- ``unrouted``: a well-formed message the route does not select;
- ``unusable``: routed, but the layout is strict and the message lacks an
  array or required object, or an array holds a null element;
- ``ok``: flattened into rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.functions.json import exact_numbers
from msgflow.operators.layout import Layout, Leaf, Node, Route

CORRUPT = "_corrupt"
MESSAGE = "_msg"
TEXT = "_text"
STATUS = "_status"

OK = "ok"
MALFORMED = "malformed"
UNROUTED = "unrouted"
UNUSABLE = "unusable"


def payload_text(records: DataFrame, value: str = "value") -> Column:
    """The payload as text; binary topic values are decoded as UTF-8."""
    dtype = records.schema[value].dataType
    col = F.col(value)
    return col.cast("string") if isinstance(dtype, T.BinaryType) else col


def is_one_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    Spark's JSON readers stop after the first complete value and ignore what
    follows. So the text is scanned inside an array and inside an object: what
    would close the one too early is not valid in the other. These scans take single
    quotes for double ones, so there may be none outside strings.
    """
    outside = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{") & alone & inside & (~text.contains("'") | ~outside.contains("'")), F.lit(False))


def parse_messages(
    records: DataFrame,
    layout: Layout,
    route: Route | None = None,
    value: str = "value",
) -> DataFrame:
    """Add the parsed message, its text and its status to every record.

    The parse sits inside a generator so that the optimizer cannot copy the
    ``from_json`` call into the filters it derives later; each payload is
    parsed once.
    """
    effective = layout.with_keys(*route.keys) if route else layout
    schema = effective.schema().add(CORRUPT, T.StringType())
    text = payload_text(records, value)
    parsed = F.from_json(exact_numbers(text), schema, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})
    staged = records.select("*", F.inline(F.array(F.struct(text.alias(TEXT), parsed.alias(MESSAGE)))))

    if layout.text_arrays:
        msg = F.col(MESSAGE)
        for key in layout.text_arrays:
            # A string holding the array fails the typed parse of that key;
            # read it again as text and parse the text, only for those rows.
            array_type = schema[key].dataType
            raw = F.from_json(F.col(TEXT), T.StructType([T.StructField(key, T.StringType())]))[key]
            from_text = F.when(raw.rlike(r"^\s*\["), F.from_json(exact_numbers(raw), array_type))
            msg = msg.withField(
                key,
                F.when(msg[key].isNull() & msg[CORRUPT].isNotNull(), from_text).otherwise(msg[key]),
            )
        # Materialised by a generator as well, so the optimizer cannot copy
        # the second parse into later expressions.
        others = [c for c in staged.columns if c != MESSAGE]
        staged = staged.select(*others, F.inline(F.array(F.struct(msg.alias(MESSAGE)))))

    msg = F.col(MESSAGE)
    text_col = F.col(TEXT)
    is_object = msg.isNotNull() & is_one_object(text_col)
    routed = route.condition(msg) if route else F.lit(True)
    usable = F.expr(_valid(_quote(MESSAGE), layout.tree(), set(layout.required))) if layout.strict else F.lit(True)
    status = (
        F.when(~is_object, F.lit(MALFORMED))
        .when(~routed, F.lit(UNROUTED))
        .when(usable, F.lit(OK))
        .otherwise(F.lit(UNUSABLE))
    )
    return staged.withColumn(STATUS, status)


MISSING_ARRAY = "missing array"
MISSING_SECTION = "missing section"
NULL_ELEMENT = "null element"


def message_value(text: Column, layout: Layout) -> Column:
    """The message as a variant, in which each part can be read whatever is wrong with the others; NULL if it is not a JSON object.

    A variant cannot hold a key twice, so such a message is first reduced to what ``layout`` reads of it.
    """
    reduced = F.to_json(F.from_json(text, layout.schema(), {"allowSingleQuotes": "false"}))
    return F.when(is_one_object(text), F.coalesce(F.try_parse_json(text), F.try_parse_json(reduced)))


def array_of(value: Column, key: str) -> Column:
    """The elements of the array under ``key`` of a variant, without its nulls; NULL if there is no array."""
    elements = F.try_variant_get(value, f"$.{key}", "array<variant>")
    return F.filter(elements, lambda x: x.isNotNull() & ~F.is_variant_null(x))


def defects(value: Column, layout: Layout) -> Column:
    """What keeps a well-formed message from being flattened by ``layout``, each kind of defect once.

    An array that is absent, null or something else is a missing array, except that
    one of ``text_arrays`` may be a string that holds it. A required object that is absent, null
    or something else is a missing section. A null in an array is a null element and nothing more.
    """
    return F.array_distinct(_defects(value, layout.tree(), layout))


def _element_defects(node: Node, layout: Layout) -> Callable[[Column], Column]:
    def found(element: Column) -> Column:
        missing = element.isNull() | F.is_variant_null(element)
        return F.when(missing, F.array(F.lit(NULL_ELEMENT))).otherwise(_defects(element, node, layout))

    return found


def _defects(value: Column, node: Node, layout: Layout) -> Column:
    found = []
    for key, child in node.children.items():
        if child.kind == "array":
            elements = F.try_variant_get(value, f"$.{key}", "array<variant>")
            if key in layout.text_arrays and not node.path:
                held = F.try_parse_json(F.try_variant_get(value, f"$.{key}", "string"))
                elements = F.coalesce(elements, F.try_variant_get(held, "$", "array<variant>"))
            of_each = F.transform(elements, _element_defects(child, layout))
            found.append(F.coalesce(F.flatten(of_each), F.array(F.lit(MISSING_ARRAY))))
        elif child.kind == "object":
            part = F.try_variant_get(value, f"$.{key}", "variant")
            if child.path in layout.required:
                found.append(F.when(F.coalesce(F.schema_of_variant(part).startswith("OBJECT"), F.lit(False)), F.array().cast("array<string>")).otherwise(F.array(F.lit(MISSING_SECTION))))
            if _has_arrays(child):
                found.append(F.when(part.isNotNull(), _defects(part, child, layout)).otherwise(F.array().cast("array<string>")))
    return F.concat(*found) if found else F.array().cast("array<string>")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _valid(ref: str, node: Node, required: set[str], depth: int = 0) -> str:
    """SQL condition, true when every array under ``node`` is present with no
    null element and every required object is present.

    Written as one SQL expression (nested ``forall`` lambdas) so the whole
    check is built in one step rather than node by node.
    """
    conds: list[str] = []
    for key, child in node.children.items():
        sub = f"{ref}.{_quote(key)}"
        if child.kind == "array":
            var = f"x{depth}"
            inner = _valid(var, child, required, depth + 1)
            conds.append(f"coalesce(forall({sub}, {var} -> {var} IS NOT NULL AND {inner}), false)")
        elif child.kind == "object":
            inner = _valid(sub, child, required, depth)
            if child.path in required:
                conds.append(f"({sub} IS NOT NULL AND {inner})")
            elif _has_arrays(child):
                conds.append(f"({sub} IS NULL OR {inner})")
    return "(" + " AND ".join(conds) + ")" if conds else "true"


def _has_arrays(node: Node) -> bool:
    return any(c.kind == "array" or (c.kind == "object" and _has_arrays(c)) for c in node.children.values())


def unnest(parsed: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Explode the parsed messages into one row per innermost combination.

    Leaves are projected as soon as their object is reached, so each explode
    carries only the columns still needed. Projections are written as SQL
    expressions, one call per step.
    """
    tree = layout.tree()
    leaf_slots: dict[str, list[int]] = {}
    for i, leaf in enumerate(layout.leaves):
        leaf_slots.setdefault(leaf.path, []).append(i)
    counter = itertools.count()
    live = list(keep) + [MESSAGE]
    df = parsed.selectExpr(*[_quote(c) for c in live])
    work: list[tuple[str, Node]] = [(MESSAGE, tree)]
    while work:
        name, node = work.pop(0)
        exprs: list[str] = []
        names: list[str] = []
        arrays: list[tuple[str, Node]] = []
        _collect(_quote(name), node, leaf_slots, exprs, names, arrays)
        live.remove(name)
        carried = [_quote(c) for c in live]
        if not arrays:
            df = df.selectExpr(*carried, *exprs)
            live += names
            continue
        # The leaves of this object and the explode of its first array share
        # one projection; sibling arrays are carried and exploded after it.
        siblings: list[tuple[str, Node]] = []
        for array, child in arrays[1:]:
            array_name = f"_a{next(counter)}"
            exprs.append(f"{array} AS {_quote(array_name)}")
            names.append(array_name)
            siblings.append((array_name, child))
        element_name = f"_e{next(counter)}"
        df = df.selectExpr(*carried, *exprs, f"explode({arrays[0][0]}) AS {_quote(element_name)}")
        live += names + [element_name]
        work.append((element_name, arrays[0][1]))
        for array_name, child in siblings:
            element_name = f"_e{next(counter)}"
            live.remove(array_name)
            df = df.selectExpr(
                *[_quote(c) for c in live], f"explode({_quote(array_name)}) AS {_quote(element_name)}"
            )
            live.append(element_name)
            work.append((element_name, child))
    out = []
    for i, leaf in enumerate(layout.leaves):
        value = _quote(f"_l{i}")
        if leaf.default is not None:
            value = f"coalesce({value}, {_literal(leaf.default)})"
        out.append(f"{value} AS {_quote(leaf.name)}")
    return df.selectExpr(*[_quote(c) for c in keep], *out)


def _collect(ref: str, node: Node, leaf_slots, exprs: list[str], names: list[str], arrays) -> None:
    for key, child in node.children.items():
        sub = f"{ref}.{_quote(key)}"
        if child.kind == "leaf":
            for i in leaf_slots.get(child.path, []):
                exprs.append(f"{sub} AS {_quote(f'_l{i}')}")
                names.append(f"_l{i}")
        elif child.kind == "object":
            _collect(sub, child, leaf_slots, exprs, names, arrays)
        elif _needed(child, leaf_slots):
            arrays.append((sub, child))


def _needed(node: Node, leaf_slots: dict[str, list[int]]) -> bool:
    """An array is exploded only when leaves lie at or below it."""
    if node.kind == "leaf":
        return node.path in leaf_slots
    return any(_needed(c, leaf_slots) for c in node.children.values())


def route_messages(records: DataFrame, route: Route, value: str = "value") -> DataFrame:
    """The records whose payload is a JSON object selected by ``route``,
    with their own columns; nothing else of the message is checked."""
    layout = Layout(leaves=tuple(Leaf(k, k) for k in route.keys), strict=False)
    parsed = parse_messages(records, layout, route, value)
    return parsed.where(F.col(STATUS) == OK).select(*records.columns)


def flatten(
    records: DataFrame,
    layout: Layout,
    route: Route | None = None,
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of the accepted messages; ``keep`` carries record columns along."""
    parsed = parse_messages(records, layout, route, value)
    return unnest(parsed.where(F.col(STATUS) == OK), layout, keep)


def quarantine(
    records: DataFrame,
    layout: Layout,
    route: Route | None = None,
    value: str = "value",
) -> DataFrame:
    """The records set aside: malformed ones and routed but unusable ones.

    Columns are the record's own, with the payload as text.
    """
    parsed = parse_messages(records, layout, route, value)
    return rejected(parsed, value)


def rejected(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Quarantined records of an already classified DataFrame."""
    cols = [c for c in parsed.columns if c not in (MESSAGE, TEXT, STATUS)]
    out = [F.col(TEXT).alias(c) if c == value else F.col(c) for c in cols]
    return parsed.where(F.col(STATUS).isin(MALFORMED, UNUSABLE)).select(*out)


def slim(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Classified records with only what :func:`unnest` and :func:`rejected` read of them, for storing.

    Accepted records keep their message and rejected ones their text; the payload itself is left out.
    """
    accepted, left_out = F.col(STATUS) == OK, F.col(STATUS).isin(MALFORMED, UNUSABLE)
    kept = {value: F.lit(None).cast("string"), TEXT: F.when(left_out, F.col(TEXT)), MESSAGE: F.when(accepted, F.col(MESSAGE))}
    return parsed.select(*[kept[c].alias(c) if c in kept else F.col(c) for c in parsed.columns])

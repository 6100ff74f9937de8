"""Relational building blocks: filters, lookups, rankings and totals.

Each operator is written so that one hot key cannot pile a large share of the
rows into one task:

- lookups first reduce the reference side to one row per key (counts of each
  outcome), so its shuffle shrinks and a matched key never multiplies rows
  before the join; the multiplication is replayed afterwards, locally;
- rows whose lookup key is NULL can never match, so they get a spread-out
  key instead of all hashing to one partition;
- "latest per key" and totals are aggregations joined back to the rows, so
  partial aggregation runs before the shuffle and a large group is never
  buffered by a window in one task;
- what remains (a key that is hot on the row side) is split at run time by
  adaptive execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number of buckets over which rows with a NULL lookup key are spread.
NULL_KEY_BUCKETS = 4096


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name positional columns after ``schema`` and cast them to its types.

    Casts that cannot be made give NULL rather than failing the job; a
    different number of columns is an error.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns cannot take the {len(schema.fields)} names of the schema")
    cols = [
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ]
    return df.select(*cols)


def fill_missing(df: DataFrame, columns: Sequence[str], text: str = "null") -> DataFrame:
    """Replace NULL in the given text columns by ``text``."""
    return df.select(*[F.coalesce(F.col(c), F.lit(text)).alias(c) if c in columns else F.col(c) for c in df.columns])


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` is present and differs from ``value``."""
    return df.where(F.col(column) != F.lit(value))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order_by`` (default: all
    columns left to right), NULLs first.

    Planned as a top-k: each task keeps its best ``n`` rows and only those are
    merged, so no full sort or shuffle of the input happens.
    """
    columns = list(order_by or df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(n)


def flag(condition: Column) -> Column:
    """'Y' where the condition holds, 'N' where it fails or is unknown."""
    return F.when(F.coalesce(condition, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def with_lookup_keys(rows: DataFrame, keys: Sequence[str], name: str) -> tuple[DataFrame, list[str]]:
    """Add lookup-key columns ``<name>_k<i>`` for a left lookup on ``keys``.

    They equal the keys, except that a row with any NULL key gets a key text
    drawn from NULL_KEY_BUCKETS values, so such rows spread over the shuffle
    instead of landing in one task. The lookup also requires the original
    keys to be non-NULL, so these rows never match whatever that text is.
    """
    any_null = reduce_or([F.col(k).isNull() for k in keys])
    # A hash of the whole row: deterministic (so batch and stream plans
    # allow it and retries place rows identically) and spread out. Exact
    # copies share a bucket; adaptive skew handling splits what remains.
    bucket = F.pmod(F.xxhash64(F.struct("*")), F.lit(NULL_KEY_BUCKETS))
    spread = F.concat(F.lit("\u0000null-"), bucket.cast("string"))
    names = [f"{name}_k{i}" for i in range(len(keys))]
    cols = [
        (F.when(any_null, spread).otherwise(F.col(k)) if i == 0 else F.col(k)).alias(n)
        for i, (k, n) in enumerate(zip(keys, names))
    ]
    return rows.select("*", *cols), names


def reduce_or(conds: Sequence[Column]) -> Column:
    """Any of the conditions."""
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def reduce_and(conds: Sequence[Column]) -> Column:
    """All of the conditions (true for none)."""
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def own_shuffle(name: str, left: Sequence[Column], right: Sequence[Column]) -> Column:
    """A condition that always holds where the keys are equal, to add to a join on them.

    Both sides of the join are then shuffled right below it, even where one
    was aggregated or joined on the same keys before. Only so can adaptive
    execution split a key that has many rows.
    """
    return F.hash(F.lit(name), *left) == F.hash(F.lit(name), *right)


def flag_counts(table: DataFrame, table_keys: Sequence[str], condition: Column, name: str) -> DataFrame:
    """Per key of ``table`` (NULL keys dropped), how many rows satisfy
    ``condition`` (``<name>_y``) and how many do not (``<name>_n``).

    Partial aggregation runs before the shuffle, so the table side of a
    lookup shrinks to one row per key before it moves.
    """
    holds = F.coalesce(condition, F.lit(False))
    return (
        table.where(reduce_and([F.col(k).isNotNull() for k in table_keys]))
        .groupBy(*[F.col(k).alias(f"{name}_r{i}") for i, k in enumerate(table_keys)])
        .agg(F.count_if(holds).alias(f"{name}_y"), F.count_if(~holds).alias(f"{name}_n"))
    )


def attach_counts(
    rows: DataFrame,
    keys: Sequence[str],
    counts: DataFrame,
    name: str,
    lookup: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join per-key counts made by :func:`flag_counts` (or shaped like
    them) to ``rows``; unmatched rows get NULL counts.

    ``lookup`` names key columns made earlier by :func:`with_lookup_keys`.
    """
    keyed, made = (rows, list(lookup)) if lookup else with_lookup_keys(rows, keys, name)
    cond = reduce_and(
        [keyed[k].isNotNull() for k in keys]
        + [keyed[lk] == counts[f"{name}_r{i}"] for i, lk in enumerate(made)]
        + [own_shuffle(name, [keyed[lk] for lk in made], [counts[f"{name}_r{i}"] for i in range(len(made))])]
    )
    joined = keyed.join(counts, cond, "left")
    drop = [f"{name}_r{i}" for i in range(len(keys))] + ([] if lookup else made)
    return joined.drop(*drop)


def attach_flag_counts(
    rows: DataFrame,
    keys: Sequence[str],
    table: DataFrame,
    table_keys: Sequence[str],
    condition: Column,
    name: str,
    lookup: Sequence[str] | None = None,
) -> DataFrame:
    """Left-match ``rows`` to ``table`` on exact keys (NULL never matches) and
    attach how many matching rows satisfy ``condition`` and how many do not."""
    return attach_counts(rows, keys, flag_counts(table, table_keys, condition, name), name, lookup)


def expand_flag(df: DataFrame, name: str, output: str) -> DataFrame:
    """Replace the counts of :func:`attach_flag_counts` by one row per
    matching table row carrying 'Y' or 'N', or one 'N' row without a match."""
    yes, no = F.col(f"{name}_y"), F.col(f"{name}_n")
    flags = F.when(yes.isNull(), F.array(F.lit("N"))).otherwise(
        F.concat(
            F.array_repeat(F.lit("Y"), yes.cast("int")),
            F.array_repeat(F.lit("N"), no.cast("int")),
        )
    )
    cols = [c for c in df.columns if c not in (f"{name}_y", f"{name}_n")]
    return df.select(*cols, F.explode(flags).alias(output))


def lookup(
    rows: DataFrame,
    keys: Sequence[str],
    table: DataFrame,
    table_keys: Sequence[str],
    columns: Mapping[str, str] | Sequence[str],
    name: str = "lookup",
    replay: bool = True,
) -> DataFrame:
    """Left join of ``rows`` to a reference table on exact keys, adding the
    table's ``columns`` (a list, or a mapping of table column to output
    name): one row per matching table row, copies included, and one row
    with NULLs without a match. NULL keys never match.

    The table is reduced to one row per distinct (key, values) with its
    count before the join, and the copies are replayed after it, so a
    repeated reference row never multiplies rows ahead of the shuffle. With
    ``replay=False`` the copies are not replayed; the count is kept in
    ``<name>_c`` (1 without a match) for :func:`replay_copies` later.
    """
    outputs = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    counts = (
        table.where(reduce_and([F.col(k).isNotNull() for k in table_keys]))
        .groupBy(
            *[F.col(k).alias(f"{name}_r{i}") for i, k in enumerate(table_keys)],
            *[F.col(src).alias(f"{name}_v{i}") for i, src in enumerate(outputs)],
        )
        .agg(F.count(F.lit(1)).alias(f"{name}_c"))
    )
    keyed, made = with_lookup_keys(rows, keys, name)
    cond = reduce_and(
        [keyed[k].isNotNull() for k in keys]
        + [keyed[lk] == counts[f"{name}_r{i}"] for i, lk in enumerate(made)]
        + [own_shuffle(name, [keyed[lk] for lk in made], [counts[f"{name}_r{i}"] for i in range(len(made))])]
    )
    joined = keyed.join(counts, cond, "left")
    kept = joined.select(
        *[F.col(c) for c in rows.columns],
        *[F.col(f"{name}_v{i}").alias(out) for i, out in enumerate(outputs.values())],
        F.coalesce(F.col(f"{name}_c"), F.lit(1)).alias(f"{name}_c"),
    )
    return replay_copies(kept, name) if replay else kept


def replay_copies(df: DataFrame, name: str) -> DataFrame:
    """Repeat each row ``<name>_c`` times and drop the count."""
    cols = [c for c in df.columns if c != f"{name}_c"]
    repeat = F.explode(F.array_repeat(F.lit(0), F.col(f"{name}_c").cast("int"))).alias(f"{name}_copy")
    return df.select(*cols, repeat).drop(f"{name}_copy")


def lookup_value(
    rows: DataFrame,
    keys: Sequence[str],
    table: DataFrame,
    table_keys: Sequence[str],
    value: str,
    output: str,
    name: str,
) -> DataFrame:
    """:func:`lookup` of a single column ``value``, added as ``output``."""
    return lookup(rows, keys, table, table_keys, {value: output}, name)


def null_safe_join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition on column pairs where NULL equals NULL."""
    return reduce_and([left[a].eqNullSafe(right[b]) for a, b in pairs])


def latest_per_key(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Rows holding their group's greatest ``time``, ties included.

    NULL keys form one group; a NULL time is older than any time, so it wins
    only in a group without times. Computed as a grouped maximum joined back,
    so no group is ever gathered in one task.
    """
    best = df.groupBy(*[F.col(k).alias(f"_best_{k}") for k in keys]).agg(F.max(time).alias("_best_time"))
    cond = null_safe_join_on(df, best, [(k, f"_best_{k}") for k in keys] + [(time, "_best_time")])
    return df.join(best, cond, "inner").select(*[df[c] for c in df.columns])


def rank_by_recency(
    df: DataFrame, keys: Sequence[str], time: str, output: str = "rk", bucket: str = "hour"
) -> DataFrame:
    """Add ``output`` = 1 + the number of rows of the same key with a later
    ``time`` (newest first, ties share a rank, gaps follow ties; NULL times
    are oldest and tie with each other; NULL keys form one group).

    No window ever holds a whole key: rows are counted per (key, time), the
    counts are summed per (key, ``bucket`` of time), and the rank adds the
    rows of later buckets (a window over a key's buckets) to the rows later
    in the same bucket (a window over one key and bucket). A key with a
    large share of the rows is thus spread over its buckets. The ranks are
    joined back to the rows.
    """
    b = F.date_trunc(bucket, F.col(time))
    per_time = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_n")).withColumn("_b", b)
    per_bucket = per_time.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    by_bucket = (
        Window.partitionBy(*keys).orderBy(F.col("_b").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    )
    later_buckets = per_bucket.select(
        *[F.col(k).alias(f"_lb_{k}") for k in keys],
        F.col("_b").alias("_lb_b"),
        F.coalesce(F.sum("_bn").over(by_bucket), F.lit(0)).alias("_later_b"),
    )
    in_bucket = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col(time).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = per_time.select(*keys, time, "_b", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)).alias("_later_t"))
    cond = null_safe_join_on(within, later_buckets, [(k, f"_lb_{k}") for k in keys] + [("_b", "_lb_b")])
    ranks = within.join(later_buckets, cond, "inner").select(
        *[F.col(k).alias(f"_rank_{k}") for k in keys],
        F.col(time).alias("_rank_time"),
        (F.col("_later_b") + F.col("_later_t") + 1).cast(T.IntegerType()).alias(output),
    )
    cond = null_safe_join_on(df, ranks, [(k, f"_rank_{k}") for k in keys] + [(time, "_rank_time")])
    return df.join(ranks, cond, "inner").select(*[df[c] for c in df.columns], ranks[output])


def partition_totals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], suffix: str = "_sum"
) -> DataFrame:
    """Add to every row the sums of ``measures`` over its key group (NULL
    keys group together; NULL measures are skipped)."""
    totals = df.groupBy(*[F.col(k).alias(f"_tot_{k}") for k in keys]).agg(
        *[F.sum(m).alias(f"{m}{suffix}") for m in measures]
    )
    cond = null_safe_join_on(df, totals, [(k, f"_tot_{k}") for k in keys])
    return df.join(totals, cond, "inner").select(
        *[df[c] for c in df.columns], *[totals[f"{m}{suffix}"] for m in measures]
    )


def as_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """Text read as a decimal number; empty or unreadable text gives NULL.

    The default keeps ten decimal places, so sums are exact before any
    rounding of the result.
    """
    return text.try_cast(T.DecimalType(precision, scale))


def group_totals(
    df: DataFrame, keys: Sequence[str], measures: dict[str, str], precision: int = 38, scale: int = 2
) -> DataFrame:
    """One row per key group with the sums of text measures read as decimals.

    ``measures`` maps output names to text columns. Values are summed at
    full precision and the sum is rounded to ``scale`` places. Unreadable
    text is skipped; a group with nothing readable gets NULL. NULL keys form
    groups.
    """
    return df.groupBy(*keys).agg(
        *[
            F.sum(as_decimal(F.col(src))).cast(T.DecimalType(precision, scale)).alias(out)
            for out, src in measures.items()
        ]
    )


def collect_json(df: DataFrame, key: str, fields: Sequence[str], output: str = "values") -> DataFrame:
    """Per ``key``, the sorted array of compact JSON texts of ``fields``.

    Duplicates are kept. Identical texts are counted before they are
    gathered, so a group's list holds distinct texts with their counts and is
    only expanded in the last step.
    """
    text = F.to_json(F.struct(*[F.col(f) for f in fields]))
    counted = df.groupBy(key, text.alias("_json")).agg(F.count(F.lit(1)).alias("_n"))
    gathered = counted.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_json", "_n"))).alias("_s"))
    return gathered.select(
        key,
        F.flatten(F.transform("_s", lambda x: F.array_repeat(x["_json"], x["_n"].cast("int")))).alias(output),
    )

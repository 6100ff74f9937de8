"""Physical plans: one parse per message, no Python, shuffles only where a
job needs them, and filters pushed into the scan."""

from msgflow.operators.flatten import flatten
from msgflow.operators.layouts import RECEIPTS, TRACKING_EVENTS
from msgflow.plans import declarations
from msgflow.sources.topics import Topic, scan_topic


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_parses_once_without_python_or_shuffle(spark, sf001):
    for layout, table in ((RECEIPTS, "receipt_msgs"), (TRACKING_EVENTS, "tracking_msgs")):
        records = spark.read.parquet(f"{sf001}/{table}.parquet")
        plan = plan_of(flatten(records, layout))
        assert plan.count("from_json(") == 1
        assert "Exchange" not in plan
        assert "EvalPython" not in plan


def test_declaration_flatten_parses_payload_once(spark, sf001):
    plan = plan_of(declarations.flatten_declarations(spark, sf001))
    # The payload is parsed once; a second, rarer parse reads parseData held
    # as a JSON string, and only when the typed parse found a string there.
    assert "EvalPython" not in plan
    main = [line for line in plan.splitlines() if "from_json(" in line]
    assert len(main) <= 2


def test_offset_bounds_reach_the_scan(spark, sf001):
    topic = Topic.files(f"{sf001}/declaration_msgs.parquet")
    df = scan_topic(spark, topic, starting={0: 10}, ending={0: 20}, min_partitions=1)
    plan = plan_of(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "offset" in pushed[0] and "partition" in pushed[0]


def test_lookups_shuffle_reduced_reference_sides(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = declarations.validate_declarations(spark, sf001)
        plan = plan_of(df)
        # Four lookups; every reference side is aggregated before its join,
        # and each lookup shuffles the units itself, so that a hot key can be split.
        assert plan.count("SortMergeJoin") == 4
        assert plan.count("HashAggregate") >= 8
        unit_shuffles = [l for l in plan.splitlines() if "Exchange hashpartitioning(unit_k0" in l]
        assert len(unit_shuffles) == 2
        assert df.count() == declarations.validate_declarations(spark, sf001).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_preview_is_a_top_k(spark, sf001):
    plan = plan_of(declarations.preview_validations(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_column_pruning_reaches_certificates(spark, sf001):
    plan = plan_of(declarations.check_certificate(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema: struct<CTNR_PACKING_CERT_NO" in line]
    assert schemas
    assert all("TTL_WT" not in line and "VSL_NAME" not in line for line in schemas)


def test_null_lookup_keys_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from msgflow.operators.relational import attach_flag_counts

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Made-up rows: every one has a NULL key, the worst case for a hash join.
        rows = spark.range(20000).select(F.col("id"), F.lit(None).cast("string").alias("k"))
        table = spark.createDataFrame([("a", "x")], "k string, v string")
        joined = attach_flag_counts(rows, ["k"], table, ["k"], F.col("v") == "x", "t")
        sizes = joined.rdd.glom().map(len).collect()
        assert sum(sizes) == 20000
        assert max(sizes) < 20000 / 2
        assert joined.where("t_y IS NOT NULL").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_hot_lookup_key_is_split(spark):
    from pyspark.sql import functions as F

    from msgflow.operators.relational import attach_flag_counts, lookup

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Made-up rows: seven tenths of them share one key.
        rows = spark.range(0, 200000, 1, 8).select(F.col("id"), F.when(F.col("id") % 10 < 7, "hot").otherwise(F.col("id").cast("string")).alias("k"))
        table = spark.range(2000).select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), F.lit("x").alias("v"))
        for joined in (
            attach_flag_counts(rows, ["k"], table, ["k"], F.col("v") == "x", "t"),
            lookup(rows, ["k"], table, ["k"], ["v"]),
        ):
            assert len(joined.collect()) == 200000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_decisions_join_receipts_before_the_units(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joins = [line for line in plan_of(declarations.validate_declarations(spark, sf001)).splitlines() if "SortMergeJoin" in line]
        assert "rcpt_k0" in joins[0]  # the last join that the units pass
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")

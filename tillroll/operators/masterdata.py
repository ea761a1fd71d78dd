"""Customer and product master data.

A master has one row per raw spelling of a name seen in the fact table, with its
standardized name, entity key and the number of sales written that way. Spellings that
differ only in case or outer spaces share a key but stay separate rows; golden records
collapse them per key.

All of these are one aggregation over the fact table. Spark aggregates partially on every
partition before the shuffle, so a hot spelling (a large account written the same way in
millions of sales) costs one partial row per partition, not a hot task. A job that needs
both masters and the quality summary stores :func:`name_counts` once and gives it to each as
``counts``; then only that reads the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions.names import entity_key, standardize_name
from tillroll.operators.ids import max_id, with_dense_ids

ENTITY_COLUMNS = {"customers": "customer_name", "products": "product_name"}
KEY_COLUMNS = {"customers": "customer_key", "products": "product_key"}


def distinct_names(tx: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL raw spellings of ``column`` as ``original_name``."""
    return tx.select(F.col(column).alias("original_name")).where(F.col("original_name").isNotNull()).distinct()


def master_lookup(master: DataFrame, entity: str) -> DataFrame:
    """A master projected for joining on the raw name.

    Columns: ``<entity>_name``, ``standardized_<entity>_name``, ``<entity>_key`` with
    ``entity`` 'customer' or 'product'.
    """
    return master.select(
        F.col("original_name").alias(f"{entity}_name"),
        F.col("standardized_name").alias(f"standardized_{entity}_name"),
        F.col(f"{entity}_key"),
    )


def attach_counts(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each spelling's ``record_count`` to a list of spellings; the NULL group drops out.

    The masters compute names and counts in one aggregation; this join is for callers
    that hold the two separately.
    """
    return names.join(counts, "original_name", "inner")


def name_counts(tx: DataFrame) -> DataFrame:
    """Sales per raw customer spelling and per raw product spelling, NULL as one group.

    Columns: entity ('customers' or 'products'), name, record_count.
    """
    stacked = tx.select(
        F.expr("stack(2, 'customers', customer_name, 'products', product_name) AS (entity, name)")
    )
    return stacked.groupBy("entity", "name").agg(F.count(F.lit(1)).alias("record_count"))


def _master(tx: DataFrame, entity: str, counts: DataFrame | None) -> DataFrame:
    column, key_name = ENTITY_COLUMNS[entity], KEY_COLUMNS[entity]
    if counts is None:
        counts = (
            tx.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("original_name"))
            .agg(F.count(F.lit(1)).alias("record_count"))
        )
    else:
        named = counts.where((F.col("entity") == entity) & F.col("name").isNotNull())
        counts = named.select(F.col("name").alias("original_name"), "record_count")
    name = F.col("original_name")
    return counts.select(
        "original_name",
        standardize_name(name).alias("standardized_name"),
        entity_key(name).alias(key_name),
        "record_count",
    )


def master_customers(tx: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL customer spelling: standardized_name, customer_key, record_count."""
    return _master(tx, "customers", counts)


def master_products(tx: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL product spelling: standardized_name, product_key, record_count."""
    return _master(tx, "products", counts)


def data_quality_summary(tx: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Two rows, customers and products: total rows, distinct raw names, repeats.

    NULL counts as one distinct name. An empty table still gives both rows, as zeros,
    because a two-row zero frame is added before the final aggregation.
    """
    per_name = name_counts(tx) if counts is None else counts
    per_entity = per_name.groupBy("entity").agg(
        F.sum("record_count").alias("total_records"),
        F.count(F.lit(1)).alias("unique_records"),
    )
    zeros = tx.sparkSession.createDataFrame(
        [(e, 0, 0) for e in ENTITY_COLUMNS], "entity string, total_records long, unique_records long"
    )
    both = per_entity.unionByName(zeros).groupBy("entity").agg(
        F.sum("total_records").cast("bigint").alias("total_records"),
        F.sum("unique_records").cast("bigint").alias("unique_records"),
    )
    return both.select(
        F.col("entity").alias("entity_type"),
        "total_records",
        "unique_records",
        (F.col("total_records") - F.col("unique_records")).alias("duplicate_records"),
        F.col("unique_records").alias("standardization_applied"),
    )


def golden_records(master: DataFrame, key: str) -> DataFrame:
    """One row per entity key with its surviving spelling and total sales.

    The survivor has the highest record_count, ties going to the smallest spelling by code
    point. ``spelling_count`` counts the key's spellings.
    """
    survivor = F.min_by(
        F.struct("original_name", "standardized_name"),
        F.struct((-F.col("record_count")).alias("neg_count"), F.col("original_name")),
    )
    return master.groupBy(key).agg(
        survivor.alias("_s"),
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).alias("spelling_count"),
    ).select(key, "_s.original_name", "_s.standardized_name", "record_count", "spelling_count")


def customer_master_history(tx: DataFrame) -> DataFrame:
    """Which spelling each customer key carried from when to when, as sales were loaded.

    After every load day (the UTC date of ``created_at``) a key carries the spelling that
    :func:`golden_records` gives over all sales loaded so far. One row per unbroken period:
    customer_key, original_name, standardized_name, valid_from and valid_to, the day on which another
    name takes over (NULL for the current name). NULL names are ignored.

    Counts of a spelling only grow, so the winner after a day is the best (count, spelling) that any
    day up to it has shown. Both windows therefore run over one row per spelling and load day, never
    over sales, and a hot account has no more of those rows than any other.
    """
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    named = tx.where(F.col("customer_name").isNotNull())
    days = named.groupBy(F.col("customer_name").alias("original_name"), loaded_on.alias("day")).agg(F.count(F.lit(1)).alias("sales"))
    so_far = F.sum("sales").over(Window.partitionBy("original_name").orderBy("day"))
    counted = days.withColumn("count", so_far).withColumn("customer_key", entity_key(F.col("original_name")))
    through_day = Window.partitionBy("customer_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.min(F.struct((-F.col("count")).alias("neg_count"), "original_name")).over(through_day)
    winners = counted.select("customer_key", "day", best["original_name"].alias("original_name")).distinct()
    by_day = Window.partitionBy("customer_key").orderBy("day")
    changes = winners.withColumn("before", F.lag("original_name").over(by_day)).where("before is null or before != original_name")
    return changes.select(
        "customer_key",
        "original_name",
        standardize_name(F.col("original_name")).alias("standardized_name"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
    )


def spelling_variants(master: DataFrame, key: str = "customer_key") -> DataFrame:
    """Entity keys held by two or more spellings, with the sorted spellings."""
    return (
        master.groupBy(key)
        .agg(
            F.array_sort(F.collect_list("original_name")).alias("spellings"),
            F.count(F.lit(1)).alias("spelling_count"),
            F.sum("record_count").cast("bigint").alias("record_count"),
        )
        .where(F.col("spelling_count") >= 2)
    )


def master_key_audit(prior: DataFrame) -> DataFrame:
    """Issues of a stored customer master, one row per (customer_id, issue).

    Issues: ``key_mismatch`` (key differs from the current key rule), ``name_mismatch``
    (a standardized name that differs from the current rule), ``missing_name`` and
    ``repeated_spelling`` (an earlier row, by customer_id, has the same spelling).
    """
    first_ids = prior.groupBy("original_name").agg(F.min("customer_id").alias("_first_id"))
    name = F.col("original_name")
    checked = prior.join(first_ids, "original_name", "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("customer_key") != entity_key(name), F.lit("key_mismatch")),
            F.when(
                F.col("standardized_name").isNotNull()
                & (F.col("standardized_name") != standardize_name(name)),
                F.lit("name_mismatch"),
            ),
            F.when(F.col("standardized_name").isNull(), F.lit("missing_name")),
            F.when(F.col("customer_id") > F.col("_first_id"), F.lit("repeated_spelling")),
        )
    )
    return checked.select("customer_id", F.explode(issues).alias("issue"), "original_name")


def merge_customer_master(prior: DataFrame, tx: DataFrame, run_time) -> DataFrame:
    """Upsert a stored customer master from the fact table at ``run_time``.

    Of prior rows sharing a spelling only the one with the smallest customer_id counts.
    Spellings in the fact table get fresh counts, names and keys; known spellings keep
    their id and creation time, and ``updated_at`` moves to ``run_time`` only when
    something changed. New spellings get ids above every prior id, numbered in spelling
    order so a rerun gives the same ids. Spellings only in the prior master stay as they
    were.
    """
    prior_cols = ["customer_id", "customer_key", "standardized_name", "created_at", "updated_at", "record_count"]
    first = prior.groupBy("original_name").agg(
        F.min_by(F.struct(*prior_cols), F.col("customer_id")).alias("p")
    )
    fresh = master_customers(tx)
    merged = fresh.alias("f").join(first, "original_name", "full_outer")
    in_fact = F.col("f.record_count").isNotNull()
    known = F.col("p.customer_id").isNotNull()
    ts = F.lit(run_time).cast("timestamp")
    changed = (
        ~known
        | ~F.col("f.standardized_name").eqNullSafe(F.col("p.standardized_name"))
        | ~F.col("f.customer_key").eqNullSafe(F.col("p.customer_key"))
        | ~F.col("f.record_count").eqNullSafe(F.col("p.record_count").cast("bigint"))
    )
    rows = merged.select(
        "original_name",
        in_fact.alias("_in_fact"),
        known.alias("_known"),
        F.col("p.customer_id").alias("_prior_id"),
        F.when(in_fact, F.col("f.customer_key")).otherwise(F.col("p.customer_key")).alias("customer_key"),
        F.when(in_fact, F.col("f.standardized_name"))
        .otherwise(F.col("p.standardized_name"))
        .alias("standardized_name"),
        F.when(known, F.col("p.created_at")).otherwise(ts).alias("created_at"),
        F.when(in_fact & changed, ts).otherwise(F.col("p.updated_at")).alias("updated_at"),
        F.when(in_fact, F.col("f.record_count"))
        .otherwise(F.col("p.record_count"))
        .cast("bigint")
        .alias("record_count"),
    )
    # Known and new spellings are cut from one join, which runs once.
    checkpoint_root(prior.sparkSession)
    rows = rows.checkpoint()
    old = rows.where(F.col("_known")).withColumn("customer_id", F.col("_prior_id"))
    new = with_dense_ids(
        rows.where(~F.col("_known")),
        ["original_name"],
        name="customer_id",
        start=max_id(prior, "customer_id") + F.lit(1),
    )
    out_cols = [
        "customer_id", "customer_key", "original_name", "standardized_name",
        "created_at", "updated_at", "record_count",
    ]
    return old.select(*out_cols).unionByName(new.select(*out_cols))

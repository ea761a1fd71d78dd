"""Resolving customer spellings into entities beyond the exact key.

Two spellings link when their loose forms (:func:`tillroll.functions.names.loose_form`)
are equal, or when both loose forms have at least 8 characters and differ by one
inserted, deleted or replaced character. Spellings of one entity key link too: upper-casing joins some
that case folding keeps apart, such as the Turkish dotless i. Clusters are the connected components.

Candidate pairs come from one-character deletion variants, never from comparing all
pairs:

* a replacement at position i leaves both forms with the same variant at position i, so
  forms sharing (variant, i) are all one edit apart; each links to the group's smallest
  form (a star), which connects the group without listing its pairs;
* an insertion or deletion turns the longer form into the shorter by deleting one
  character, so joining variants against the forms themselves finds those links.

:mod:`tillroll.operators.components` then joins the links into clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions.names import key_text, loose_form
from tillroll.operators.components import connected_components

MIN_FUZZY_LENGTH = 8


def deletion_variants(forms: DataFrame, min_length: int = MIN_FUZZY_LENGTH) -> DataFrame:
    """(form, pos, variant) for every form of at least ``min_length`` characters."""
    long_forms = forms.where(F.length("form") >= min_length)
    pos = F.explode(F.sequence(F.lit(1), F.length("form"))).alias("pos")
    return long_forms.select("form", pos).select(
        "form",
        "pos",
        F.concat(F.expr("substring(form, 1, pos - 1)"), F.expr("substring(form, pos + 1)")).alias("variant"),
    )


def fuzzy_links(forms: DataFrame, min_length: int = MIN_FUZZY_LENGTH) -> DataFrame:
    """Undirected links (src, dst) between distinct loose forms one edit apart."""
    variants = deletion_variants(forms, min_length)
    # Forms sharing (variant, pos) differ only at pos; a group holds at most one form per
    # character that can stand there, so a window over it stays small.
    root = F.min("form").over(Window.partitionBy("variant", "pos"))
    replaced = variants.select("form", root.alias("root")).where(F.col("form") != F.col("root")).select(
        F.col("form").alias("src"), F.col("root").alias("dst")
    )
    targets = forms.where(F.length("form") >= min_length).select(F.col("form").alias("variant"))
    inserted = variants.where(F.length("form") > min_length).join(targets, "variant").select(
        F.col("form").alias("src"), F.col("variant").alias("dst")
    )
    return replaced.unionByName(inserted).distinct()


def customer_match_clusters(master: DataFrame) -> DataFrame:
    """Cluster customer spellings of a master (original_name, record_count).

    One row per spelling: cluster_id (smallest spelling of its cluster by code point),
    cluster_size (spellings) and cluster_records (fact rows of all its spellings).
    """
    checkpoint_root(master.sparkSession)
    spellings = master.select("original_name", "record_count").withColumn(
        "form", loose_form(F.col("original_name"))
    ).checkpoint()
    forms = spellings.select("form").distinct()
    # A key has as many rows here as spellings, so a window over them stays small.
    same_key = F.min("form").over(Window.partitionBy(key_text(F.col("original_name"))))
    keyed = spellings.select(F.col("form").alias("src"), same_key.alias("dst")).where("src != dst").distinct()
    links = fuzzy_links(forms).unionByName(keyed).checkpoint()
    comps = connected_components(links)  # of linked forms; every other form is one of its own
    labelled = spellings.join(comps.withColumnRenamed("node", "form"), "form", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("form"))
    )
    per = labelled.groupBy("component").agg(
        F.min("original_name").alias("cluster_id"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.sum("record_count").cast("bigint").alias("cluster_records"),
    )
    return labelled.join(per, "component").select("original_name", "cluster_id", "cluster_size", "cluster_records")

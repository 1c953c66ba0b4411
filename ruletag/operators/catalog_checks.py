"""Catalog-level checks and reports: validation, band overlaps and tree paths.

These read only the tag catalog, a small table that does not grow with users; they are
still written as ordinary DataFrame jobs so they run wherever the catalog lives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruletag.functions.rules import range_end, range_start
from ruletag.plans.workspace import checkpoint_root
from ruletag.sources.catalog import MODEL_LEVEL, VALUE_LEVEL
from ruletag.sources.descriptors import source_descriptors

# Problem codes reported for models and value rules.
BAD_DESCRIPTOR = "bad_descriptor"
NO_RULES = "no_rules"
DUPLICATE_VALUES = "duplicate_values"
MISSING_PARENT = "missing_parent"
NULL_RULE = "null_rule"


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """(id, kind, problems, valid) for every model (level 4) and value rule (level 5)."""
    rows = catalog.select("id", "rule", "pid", "level")
    descriptors = source_descriptors(catalog).select("id", F.col("valid").alias("_desc_ok"))
    children = rows.where(F.col("pid").isNotNull()).groupBy(F.col("pid").alias("id")).agg(
        F.count(F.lit(1)).alias("_children")
    )
    duplicated = (
        rows.where(F.col("pid").isNotNull() & F.col("rule").isNotNull())
        .groupBy("pid", "rule")
        .count()
        .where(F.col("count") > 1)
        .select(F.col("pid").alias("id"))
        .distinct()
        .withColumn("_dup", F.lit(True))
    )
    ids = rows.select(F.col("id").alias("pid")).withColumn("_parent_ok", F.lit(True))

    models = (
        rows.where(F.col("level") == MODEL_LEVEL)
        .join(descriptors, "id", "left")
        .join(children, "id", "left")
        .join(duplicated, "id", "left")
        .select(
            "id",
            F.lit("model").alias("kind"),
            F.array(
                F.when(~F.coalesce(F.col("_desc_ok"), F.lit(False)), F.lit(BAD_DESCRIPTOR)),
                F.when(F.col("_children").isNull(), F.lit(NO_RULES)),
                F.when(F.col("_dup"), F.lit(DUPLICATE_VALUES)),
            ).alias("_p"),
        )
    )
    values = (
        rows.where(F.col("level") == VALUE_LEVEL)
        .join(ids, "pid", "left")
        .select(
            "id",
            F.lit("value").alias("kind"),
            F.array(
                F.when(F.col("_parent_ok").isNull(), F.lit(MISSING_PARENT)),
                F.when(F.col("rule").isNull(), F.lit(NULL_RULE)),
            ).alias("_p"),
        )
    )
    out = models.unionByName(values)
    problems = F.array_sort(F.array_compact(F.col("_p")))
    return out.select("id", "kind", problems.alias("problems")).withColumn(
        "valid", F.size("problems") == 0
    )


def model_problems(catalog: DataFrame, model_id: int) -> list[str]:
    """Problems that stop one model from running (one tiny job; empty when runnable)."""
    own = catalog.where((F.col("id") == model_id) | (F.col("pid") == model_id))
    rows = catalog_validation(own).where(F.col("id") == model_id).collect()
    if not rows:
        return ["not_a_model"]
    if rows[0]["kind"] != "model":
        return ["not_a_model"]
    return list(rows[0]["problems"])


def range_bounds(catalog: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    """(id, start, end) for every value rule of the given range models."""
    return catalog.where(F.col("pid").isin(list(model_ids))).select(
        "id",
        range_start(F.col("rule")).alias("start"),
        range_end(F.col("rule")).alias("end"),
    )


def band_overlaps(catalog: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    """Pairs of well-formed bands under one model whose closed intervals intersect.

    Bands are joined with each other on their model id (an equi-join), then tested
    for overlap; rule_a is the smaller id.
    """
    bands = (
        catalog.where(F.col("pid").isin(list(model_ids)))
        .select("id", "pid", range_start(F.col("rule")).alias("s"), range_end(F.col("rule")).alias("e"))
        .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    )
    a = bands.select(*[F.col(c).alias(f"a_{c}") for c in bands.columns])
    b = bands.select(*[F.col(c).alias(f"b_{c}") for c in bands.columns])
    cond = (
        (F.col("a_pid") == F.col("b_pid"))
        & (F.col("a_id") < F.col("b_id"))
        & (F.col("a_s") <= F.col("b_e"))
        & (F.col("b_s") <= F.col("a_e"))
    )
    return a.join(b, cond, "inner").select(
        F.col("a_pid").alias("model_id"), F.col("a_id").alias("rule_a"), F.col("b_id").alias("rule_b")
    )


def tag_tree_paths(catalog: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(id, path, depth): names from the root down to each row, joined by ' / '.

    Parent pointers are followed one level per iteration with a join, until every row
    has reached a root (pid null) or a pid that is no catalog id (path and depth null).
    Each iteration runs one small job to see whether rows are still climbing; lineage
    is cut with a reliable checkpoint every few iterations.
    """
    nodes = catalog.select(F.col("id").alias("_pid_id"), F.col("name").alias("_pname"), F.col("pid").alias("_ppid"))
    state = catalog.select(
        "id",
        F.col("pid").alias("_next"),
        F.array(F.col("name")).alias("_names"),
        F.lit(False).alias("_broken"),
    )
    checkpoint_root(catalog.sparkSession)
    iteration = 0
    while state.where(F.col("_next").isNotNull()).limit(1).count() > 0:
        iteration += 1
        stepped = state.join(nodes, F.col("_next") == F.col("_pid_id"), "left")
        climbing = F.col("_next").isNotNull()
        found = F.col("_pid_id").isNotNull()
        state = stepped.select(
            "id",
            F.when(climbing & found, F.col("_ppid")).alias("_next"),
            F.when(climbing & found, F.concat(F.col("_names"), F.array(F.col("_pname")))).otherwise(F.col("_names")).alias("_names"),
            (F.col("_broken") | (climbing & ~found)).alias("_broken"),
        )
        if iteration % checkpoint_every == 0:
            state = state.checkpoint()
    return state.select(
        "id",
        F.when(~F.col("_broken"), F.array_join(F.reverse(F.col("_names")), " / ")).alias("path"),
        F.when(~F.col("_broken"), F.size(F.col("_names"))).cast("int").alias("depth"),
    )

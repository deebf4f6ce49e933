"""The administrative area forest: parent chains and their fold into
(pincode, district, state).

Chains are walked by a fixed number of joins against the current areas,
which are a dimension table broadcast after a size check; each chain holds
at most ten nodes, so folding one chain is a bounded per-key aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import text
from pinloom.functions.cache import per_context
from pinloom.functions.points import let as points_let
from pinloom.operators.common import broadcast_if_bounded

def current_areas(areas: DataFrame) -> DataFrame:
    cur = areas if "to_date" not in areas.columns else areas.where(F.col("to_date").isNull())
    return cur.select(F.col("id").alias("node_id"), "display_name", "aa_order", "parent_id")


def chain_arrays(starts: DataFrame, areas: DataFrame, key: str = "start_id",
                 max_depth: int = config.MAX_CHAIN_DEPTH) -> DataFrame:
    """Each start's chain as an array of nodes, depth 1 first.

    `starts` holds `key` and `node_id` (a current area). A chain ends at a
    null parent or one that names no current area, or at `max_depth` nodes,
    so a loop repeats nodes until then. Each step is one broadcast left join
    of the chain ends to the current areas, so the plan stays linear in the
    depth. Returns (key, nodes, end_parent, ended_missing): nodes are
    structs of depth, node_id, display_name, aa_order, parent_id."""
    cur = broadcast_if_bounded(current_areas(areas))

    def node(depth: int) -> F.Column:
        return F.struct(F.lit(depth).cast("int").alias("depth"), F.col("node_id"),
                        F.col("display_name"), F.col("aa_order"), F.col("parent_id"))

    chains = (starts.select(key, "node_id").join(cur, "node_id")
              .select(key, F.array(node(1)).alias("nodes"), F.col("parent_id").alias("_next")))
    for d in range(2, max_depth + 1):
        chains = (chains.join(cur, chains["_next"] == cur["node_id"], "left")
                  .select(key,
                          F.when(F.col("node_id").isNotNull(),
                                 F.concat(F.col("nodes"), F.array(node(d))))
                          .otherwise(F.col("nodes")).alias("nodes"),
                          F.when(F.col("node_id").isNotNull(), F.col("parent_id")).alias("_next")))
    last = F.element_at(F.col("nodes"), -1)
    return chains.select(key, "nodes", last["parent_id"].alias("end_parent"))


def walk_chains(starts: DataFrame, areas: DataFrame, key: str = "start_id",
                max_depth: int = config.MAX_CHAIN_DEPTH) -> DataFrame:
    """One row per (key, depth) of `chain_arrays`."""
    return (chain_arrays(starts, areas, key, max_depth)
            .select(key, F.inline("nodes")))


def area_ancestors(areas: DataFrame, max_depth: int = config.MAX_CHAIN_DEPTH) -> DataFrame:
    """Chains of every current pincode-level area."""
    starts = (current_areas(areas).where(F.col("aa_order") == config.LEVEL_PINCODE)
              .select(F.col("node_id").alias("start_id"), "node_id"))
    return walk_chains(starts, areas, "start_id", max_depth)


def _fold(nodes: F.Column, start_with_pincode: F.Column | None) -> F.Column:
    """Fold of depth-sorted chain nodes into (pincode, district, state).

    Until a pincode is set, a level-55 node or one with a strict pincode
    label supplies it and does nothing else. After that the first level-8
    node gives the district, a level-9 node gives the state and ends the
    walk, and a level-less named node gives the district if unset, else the
    state, ending the walk."""
    init = F.struct(
        (start_with_pincode if start_with_pincode is not None else F.lit(None).cast("string")).alias("pincode"),
        F.lit(None).cast("string").alias("district"),
        F.lit(None).cast("string").alias("state"),
        F.lit(False).alias("done"),
    )
    skip55 = start_with_pincode is not None

    def step(s, n):
        def st(p=None, d=None, t=None, done=None):
            return F.struct(
                (p if p is not None else s["pincode"]).alias("pincode"),
                (d if d is not None else s["district"]).alias("district"),
                (t if t is not None else s["state"]).alias("state"),
                (done if done is not None else s["done"]).alias("done"),
            )
        lvl = n["aa_order"]
        expr = F.when(s["done"], s)
        if skip55:
            expr = expr.when(lvl == config.LEVEL_PINCODE, s)
        else:
            expr = (expr.when(s["pincode"].isNull() & ((lvl == config.LEVEL_PINCODE) | n["strict_pin"].isNotNull()),
                              st(p=F.coalesce(n["label_pin"], F.lit(None).cast("string"))))
                    .when(s["pincode"].isNull(), s))
        expr = (expr
                .when((lvl == config.LEVEL_DISTRICT) & s["district"].isNull(), st(d=n["clean"]))
                .when(lvl == config.LEVEL_STATE, st(t=n["clean"], done=F.lit(True)))
                .when(lvl.isNull() & s["district"].isNull() & (n["name"] != ""), st(d=n["clean"]))
                .when(lvl.isNull() & s["district"].isNotNull() & (n["name"] != ""), st(t=n["clean"], done=F.lit(True)))
                .otherwise(s))
        return expr

    return F.aggregate(nodes, init, step)


def _node_struct(n: F.Column) -> F.Column:
    return points_let(F.coalesce(text.trim_ws(n["display_name"]), F.lit("")), lambda name: F.struct(
        n["depth"], n["aa_order"], name.alias("name"),
        text.clean_pincode(name).alias("strict_pin"),
        text.label_pincode(name).alias("label_pin"),
        text.clean_area_name(name).alias("clean"),
    ))


def fold_chains(chains: DataFrame, key: str, start_pincode: str | None = None) -> DataFrame:
    """(key, pincode, district, state) per chain of `chain_arrays`; no pincode
    gives all three null."""
    fold = _fold_from_pincode() if start_pincode else _fold_from_start()
    folded = chains.withColumn("_pin_start_", F.col(start_pincode) if start_pincode else F.lit(None).cast("string")) \
        .withColumn("_s", fold).drop("_pin_start_")
    pin = F.col("_s.pincode")
    return folded.select(
        key, pin.alias("pincode"),
        F.when(pin.isNotNull(), F.col("_s.district")).alias("district"),
        F.when(pin.isNotNull(), F.col("_s.state")).alias("state"))


@per_context
def _fold_from_start() -> F.Column:
    return _fold(F.transform(F.col("nodes"), _node_struct), None)


@per_context
def _fold_from_pincode() -> F.Column:
    return _fold(F.transform(F.col("nodes"), _node_struct), F.col("_pin_start_"))


def area_triplets(areas: DataFrame, max_depth: int = config.MAX_CHAIN_DEPTH) -> DataFrame:
    """(area_id, pincode, district, state) of every current pincode-level area."""
    starts = (current_areas(areas).where(F.col("aa_order") == config.LEVEL_PINCODE)
              .select(F.col("node_id").alias("start_id"), "node_id"))
    chains = chain_arrays(starts, areas, "start_id", max_depth)
    return fold_chains(chains, "start_id").withColumnRenamed("start_id", "area_id")


def label_key(display_name: F.Column) -> F.Column:
    """The pincode a label starts with when a dash or the end follows it."""
    return text.blank_to_null(
        F.regexp_extract(display_name, r"^\s*([0-9]{6})(?:\s*[-–]|\z)", 1))


def lookup_by_pincode(pincodes: DataFrame, areas: DataFrame, boundaries: DataFrame,
                      column: str = "pincode") -> DataFrame:
    """District and state for pincode values without a spatial test.

    The start is the lowest-id current area, of any level, with a current
    geometry and a label of the pincode followed by a dash or the end; its
    chain is folded skipping level-55 nodes. Returns (pincode, district,
    state), null district and state when no area starts with it."""
    geo = boundaries if "to_date" not in boundaries.columns else boundaries.where(F.col("to_date").isNull())
    cur = current_areas(areas).join(geo.select(F.col("aa_id").alias("node_id")), "node_id", "left_semi")
    starts = (cur.withColumn("_key", label_key(F.col("display_name")))
              .where(F.col("_key").isNotNull())
              .groupBy("_key").agg(F.min("node_id").alias("node_id")))
    wanted = pincodes.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    chosen = wanted.join(starts, "_key", "left")
    chains = chain_arrays(chosen.where(F.col("node_id").isNotNull()), areas, "_key").withColumn(
        "_pin_start", F.col("_key"))
    folded = fold_chains(chains, "_key", "_pin_start").select("_key", "district", "state")
    return (wanted.join(folded, "_key", "left")
            .select(F.col("_key").alias("pincode"), "district", "state"))

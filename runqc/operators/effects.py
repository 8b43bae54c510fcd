"""Adjusted effects: instruments, chemistries and protocols compared with the others held equal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators.metrics import metric_values
from runqc.session import checkpointed, ship_package
from runqc.warehouse import Warehouse

# Factors with a level each per run; the last may have any number of levels.
FACTORS = {"instrument": "instrument_id", "chemistry": "sequencing_chemistry_id", "protocol": "run_description"}

# Parts that a label's protocols are dealt to when their sums are formed.
PARTS = 64


def _reduced_equations(cells: pd.DataFrame) -> pd.DataFrame:
    """The part of a label's normal equations that some protocols add, with their effects solved for.

    A protocol's effect follows from the others, so it is eliminated here.  What
    is left is a small system over the constant, instruments and chemistries.
    """
    names = [("constant", "")]
    columns = [np.zeros(len(cells), int)]
    for factor in ("instrument", "chemistry"):
        codes, levels = pd.factorize(cells[factor])
        columns.append(codes + len(names))
        names += [(factor, level) for level in levels]
    protocol, protocols = pd.factorize(cells["protocol"])
    n, total = cells["n"].to_numpy(float), cells["total"].to_numpy(float)
    by_protocol, right = np.zeros((len(protocols), len(names))), np.zeros(len(names))
    left = np.zeros((len(names), len(names)))
    for column in columns:
        np.add.at(by_protocol, (protocol, column), n)
        np.add.at(right, column, total)
        for other in columns:
            np.add.at(left, (column, other), n)
    # One more than the count: the protocol's own penalty.
    weight = by_protocol[:, 0] + 1
    left -= by_protocol.T @ (by_protocol / weight[:, None])
    right -= by_protocol.T @ (np.bincount(protocol, total) / weight)
    i, j = np.nonzero(np.ones((len(names), len(names) + 1)))
    names.append(("", ""))
    factor, level = np.array(names, object).T
    amount = np.column_stack([left, right])[i, j]
    label = cells["metric_label"].iloc[0]
    return pd.DataFrame({"metric_label": label, "factor": factor[i], "level": level[i], "other_factor": factor[j], "other_level": level[j], "amount": amount})


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    """The constant and the effects of one label's instruments and chemistries."""
    wide = equations.pivot(index=["factor", "level"], columns=["other_factor", "other_level"], values="amount").fillna(0)
    left = wide[wide.index].to_numpy() + np.diag([float(factor != "constant") for factor, _ in wide.index])
    effects = np.linalg.solve(left, wide[("", "")].to_numpy())
    factor, level = zip(*wide.index, strict=True)
    return pd.DataFrame({"metric_label": equations["metric_label"].iloc[0], "factor": factor, "level": level, "effect": effects})


def adjusted_metric_effects(wh: Warehouse) -> DataFrame:
    """Per metric label, the effect of each instrument, chemistry and protocol, and its number of values.

    Each value is modelled as a constant plus one effect of each factor; the
    effects have the least sum of squared errors plus squared effects.  Runs that
    lack one of the three are left out.  The solution is exact: values are summed
    per combination of levels, and only sums over instruments and chemistries,
    which are few, meet in one task.
    """
    ship_package(wh.spark)
    runs = wh.table("sequencing_run").select("run_id", "day_id", *[F.col(c).alias(f) for f, c in FACTORS.items()]).dropna()
    cells = runs.join(metric_values(wh), ["run_id", "day_id"]).groupBy("metric_label", *FACTORS)
    cells = checkpointed(cells.agg(F.count("*").alias("n"), F.sum("value").alias("total")), "effect-cells")

    pair = ["metric_label", "factor", "level", "other_factor", "other_level"]
    parts = cells.groupBy("metric_label", F.pmod(F.hash("protocol"), F.lit(PARTS)).alias("part"))
    equations = parts.applyInPandas(_reduced_equations, ", ".join(f"{c} string" for c in pair) + ", amount double")
    summed = equations.groupBy(*pair).agg(F.sum("amount").alias("amount"))
    solved = summed.groupBy("metric_label").applyInPandas(_solve, "metric_label string, factor string, level string, effect double")
    solved = checkpointed(solved, "effects")

    # What the other effects leave of a protocol's values, shrunk by its penalty.
    found = cells
    for factor in ("constant", "instrument", "chemistry"):
        effect = solved.where(F.col("factor") == factor).select("metric_label", F.col("level").alias(factor), F.col("effect").alias(f"{factor}_effect"))
        found = found.join(effect.drop("constant"), ["metric_label"] if factor == "constant" else ["metric_label", factor])
    rest = F.col("total") - F.col("n") * (F.col("constant_effect") + F.col("instrument_effect") + F.col("chemistry_effect"))
    protocols = found.groupBy("metric_label", F.lit("protocol").alias("factor"), F.col("protocol").alias("level")).agg(
        (F.sum(rest) / (F.sum("n") + 1)).alias("effect")
    )
    counts = cells.select("metric_label", "n", F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS])))
    counts = counts.groupBy("metric_label", "factor", "level").agg(F.sum("n").alias("values"))
    return solved.unionByName(protocols).join(counts, ["metric_label", "factor", "level"])

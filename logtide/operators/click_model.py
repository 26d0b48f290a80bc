"""How likely an ad is to be clicked, by its type and page: a penalised logistic regression.

The model is fitted on the counts of each ad type and page. Given the weights
of the ad types, each page's best weight is a problem with one unknown, which
the tasks solve. What remains is a smooth function of the few ad types alone,
and Newton's method finds its minimum with one pass over the pages a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.adevents import valid_events
from logtide.session import cut_lineage
from logtide.sources.namespace import Namespace

PENALTY = 0.00005
WEIGHTS = "kind string, name string, weight double"


def placements(ns: Namespace) -> DataFrame:
    """Views and clicks together (``events``), and clicks, of each ad type and page."""
    events = valid_events(ns).where(F.col("event_type").isin("view", "click"))
    clicks = F.count_if(F.col("event_type") == "click").alias("clicks")
    return events.groupBy("ad_type", "page_id").agg(F.count(F.lit(1)).alias("events"), clicks)


def chance(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def page_weights(events: np.ndarray, clicks: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The best weight of each page (row) for given ``offsets`` of the ad types (columns).

    Newton's method, halving the range in which the root lies wherever a step would leave it."""
    wanted, weight = clicks.sum(1), np.zeros(len(events))
    reach = events.sum(1) / (2 * penalty)
    low, high = -reach, reach
    for _ in range(200):
        p = chance(offsets + weight[:, None])
        slope = (events * p).sum(1) - wanted + 2 * penalty * weight
        low, high = np.where(slope < 0, weight, low), np.where(slope > 0, weight, high)
        step = weight - slope / ((events * p * (1 - p)).sum(1) + 2 * penalty)
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        done = np.abs(step - weight).max(initial=0) < 1e-12
        weight = step
        if done:
            break
    return weight


def fit_clicks(counts: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Weights ``kind, name, weight`` of the model p = 1 / (1 + exp(-(base + ad type + page))).

    They minimise the mean log loss over all events plus ``penalty`` times the squares of all weights but the base. The
    distinct ad types are few; their weights are held on the driver. Without clicks the base is minus infinity, and
    without views infinity. ``counts`` are :func:`placements`."""
    spark = counts.sparkSession
    kinds = counts.groupBy("ad_type").agg(F.sum("events").alias("events"), F.sum("clicks").alias("clicks")).orderBy("ad_type").collect()
    total, clicked = sum(row["events"] for row in kinds), sum(row["clicks"] for row in kinds)
    if not 0 < clicked < total:
        base = [("base", "", float("inf") if clicked else float("-inf"))] if total else []
        return spark.createDataFrame(base, WEIGHTS)
    names, scaled = [row["ad_type"] for row in kinds], penalty * total
    column = {name: k for k, name in enumerate(names)}
    cells = F.collect_list(F.struct("ad_type", "events", "clicks")).alias("cells")
    pages = cut_lineage(counts.groupBy("page_id").agg(cells))

    def matrices(batch: pd.DataFrame) -> np.ndarray:
        table = np.zeros((2, len(batch), len(names)))
        for row, own in enumerate(batch["cells"]):
            for cell in own:
                table[:, row, column[cell["ad_type"]]] = cell["events"], cell["clicks"]
        return table

    def measure(offsets: np.ndarray):
        """Loss, slopes and curvature in the offsets, with every page at its best weight."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loss, slopes, curve = 0.0, np.zeros(len(names)), np.zeros((len(names), len(names)))
            for events, clicks in map(matrices, batches):
                weight = page_weights(events, clicks, offsets, scaled)
                odds = offsets + weight[:, None]
                p = chance(odds)
                spread = events * p * (1 - p)
                loss += (events * np.logaddexp(0, odds) - clicks * odds).sum() + scaled * (weight**2).sum()
                slopes += (events * p - clicks).sum(0)
                curve += np.diag(spread.sum(0)) - spread.T @ (spread / (spread.sum(1) + 2 * scaled)[:, None])
            yield pd.DataFrame({"sums": [np.concatenate([[loss], slopes, curve.ravel()])]})

        parts = pages.mapInPandas(add, "sums array<double>").collect()
        sums = np.sum([row["sums"] for row in parts], axis=0)
        return sums[0], sums[1 : 1 + len(names)], sums[1 + len(names) :].reshape(len(names), -1)

    weights = np.append(np.log(clicked / (total - clicked)), np.zeros(len(names)))  # the base, then the ad types
    ridge = np.append(0, np.full(len(names), 2 * scaled))
    spread_out = np.hstack([np.ones((len(names), 1)), np.eye(len(names))])  # offset = base + ad type

    def state(at: np.ndarray):
        loss, slopes, curve = measure(spread_out @ at)
        loss += (ridge * at**2).sum() / 2
        return loss, spread_out.T @ slopes + ridge * at, spread_out.T @ curve @ spread_out + np.diag(ridge)

    loss, slopes, curve = state(weights)
    for _ in range(100):
        step = np.linalg.solve(curve, slopes)
        if np.abs(step).max() < 1e-10:
            break
        after = state(weights - step)
        while after[0] > loss + 1e-9 * abs(loss):  # too far: the loss must not rise
            step = step / 2
            after = state(weights - step)
        weights, (loss, slopes, curve) = weights - step, after
    offsets = spread_out @ weights

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"kind": "page", "name": batch["page_id"], "weight": page_weights(*matrices(batch), offsets, scaled)})

    few = [("base", "", float(weights[0])), *(("ad_type", name, float(one)) for name, one in zip(names, weights[1:]))]
    return spark.createDataFrame(few, WEIGHTS).union(pages.mapInPandas(solve, WEIGHTS))


def rate_clicks(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``p_click`` to rows with ``ad_type`` and ``page_id``. Types and pages that the model never saw weigh nothing."""
    odds = weights.where("kind = 'base'").select(F.max("weight")).scalar()
    for kind, key in (("ad_type", "ad_type"), ("page", "page_id")):
        own = weights.where(F.col("kind") == kind).select(F.col("name").alias(key), F.col("weight").alias(f"_{kind}"))
        rows = rows.join(own, key, "left")
        odds = odds + F.coalesce(f"_{kind}", F.lit(0.0))
    return rows.withColumn("p_click", 1 / (1 + F.exp(-odds))).drop("_ad_type", "_page")

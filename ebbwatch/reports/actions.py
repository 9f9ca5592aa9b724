"""Client prioritisation, retention action effectiveness and budget allocation for the sales team.

The planning functions expect published predictions with each client's live-period ``sales_net``.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from ebbwatch.functions import named
from ebbwatch.functions.numbers import cast_money_sql
from ebbwatch.model.calibration import correct_for_class_weight
from ebbwatch.operators.labels import CLIENT_HISTORY_WINDOW
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.operators.skew import repartition_for_size, skew_join
from ebbwatch.runtime.scratch import materialize

# Minimum period sales for the medium and large client size bands.
SIZE_BANDS = (1_000, 10_000)
# Default share of period sales lost when a client churns: between 50% and 100%.
LOSS_SHARE = 0.75


@dataclass(frozen=True)
class RetentionOffer:
    """Cost and effectiveness of a retention offer. The defaults are placeholders to override.

    Attributes:
        contact_cost: Cost of one call or visit.
        discount: Discount as a share of the client's period sales.
        save_rate: Probability that the offer retains a client who would otherwise churn.
        loss_share: Share of period sales lost when a client churns.
    """

    contact_cost: float = 25.0
    discount: float = 0.01
    save_rate: float = 0.3
    loss_share: float = LOSS_SHARE

    def __post_init__(self) -> None:
        if self.contact_cost <= 0 or self.discount < 0:
            raise ValueError("contact_cost must be positive and discount not negative")


def prioritise_churners(predictions: DataFrame) -> DataFrame:
    """Rank predicted churners by value at risk: probability times non-negative sales.

    ``cumulative_share`` is the running share of the predicted churners' total value at risk.
    Other clients are included with a null priority.
    """
    clients = materialize(
        predictions.selectExpr(
            "client_id",
            "predicted_churn",
            "predicted_churn_proba",
            "sales_net",
            "predicted_churn_proba * greatest(sales_net, 0) AS value_at_risk",
        )
    )
    churners = with_running_totals(
        clients.filter("predicted_churn = 1"),
        [],
        [desc("value_at_risk"), "client_id"],
        n="1",
        risk="CAST(value_at_risk AS DECIMAL(27, 10))",
    ).selectExpr(
        *clients.columns,
        "int(n_so_far) AS priority",
        "try_divide(double(risk_so_far), double(risk_total)) AS cumulative_share",
    )
    return churners.unionByName(
        clients.filter("predicted_churn = 0"), allowMissingColumns=True
    )


def plan_retention(
    predictions: DataFrame,
    budget: float,
    churn_weight: float,
    offer: RetentionOffer = RetentionOffer(),
) -> DataFrame:
    """Allocate ``budget`` to predicted churners by descending ``expected_gain`` / ``cost``.

    Expected gain is the expected retained sales minus the offer's cost. It uses the churn
    probability corrected for the training ``churn_weight``. See ``allocate_budget`` for the output.
    """
    sales_sql = "greatest(sales_net, 0)"
    retained_sales_sql = (
        f"churn_proba * {offer.save_rate * offer.loss_share}D * {sales_sql}"
    )
    candidates = materialize(
        predictions.filter("predicted_churn = 1")
        .select(
            "client_id",
            "sales_net",
            "predicted_churn_proba",
            *named(
                churn_proba=correct_for_class_weight(
                    "predicted_churn_proba", churn_weight
                ),
                cost=f"round({offer.contact_cost}D + {offer.discount}D * {sales_sql}, 2)",
            ),
        )
        .selectExpr("*", f"{retained_sales_sql} - cost AS expected_gain")
    )
    return allocate_budget(candidates, budget)


def allocate_budget(candidates: DataFrame, budget: float) -> DataFrame:
    """Greedily allocate ``budget`` to clients by descending ``expected_gain`` / ``cost``.

    ``decision`` is ``contact``, ``over_budget``, or ``not_worth_it`` if the gain is not positive.
    Every over-budget client costs more than the remaining budget, and the gap to the optimal
    allocation is less than a single client's gain. ``cumulative_cost`` is the running total of
    cost over contacted clients.

    Each iteration uses one distributed running total to fund the longest prefix of the clients
    that are still affordable, so an unaffordable client does not block lower-priority ones.
    """
    roi = expr(
        "if(cost > 0, expected_gain / cost, if(expected_gain > 0, double('inf'), 0))"
    )
    ranked = with_running_totals(candidates, [], [roi.desc(), "client_id"], n="1")
    ranked = materialize(
        ranked.selectExpr(*candidates.columns, "int(n_so_far) AS priority")
    )

    spent, last_priority = Decimal(0), 0
    batches = [ranked.selectExpr("priority", "0D AS cumulative_cost").filter("false")]
    while True:
        remaining = f"{Decimal(str(budget)) - spent:f}"
        eligible = f"expected_gain > 0 AND priority > {last_priority} AND {cast_money_sql('cost')} <= {remaining}"
        eligible = ranked.filter(eligible).select("priority", "cost")
        if eligible.isEmpty():
            break
        batch = with_running_totals(
            eligible, [], ["priority"], cost=cast_money_sql("cost")
        )
        batch = materialize(batch.filter(f"cost_so_far <= {remaining}"))
        cumulative_cost_sql = f"double({spent:f} + cost_so_far)"
        batches.append(
            batch.select("priority", *named(cumulative_cost=cumulative_cost_sql))
        )
        last_priority, batch_cost = batch.selectExpr(
            "max(priority)", "max(cost_so_far)"
        ).first()
        spent += batch_cost

    decision_sql = """
        CASE WHEN expected_gain <= 0 THEN 'not_worth_it'
             WHEN cumulative_cost IS NULL THEN 'over_budget'
             ELSE 'contact' END"""
    allocations = ranked.join(
        reduce(DataFrame.unionByName, batches), "priority", "left"
    )
    decision_cols = named(budget=lit(float(budget)), decision=decision_sql)
    return allocations.select(*ranked.columns, "cumulative_cost", *decision_cols)


def size_band(sales_col: str = "sales_net") -> Column:
    """Bucket clients by sales: 0 for small, 1 for medium and 2 for large."""
    return expr(
        " + ".join(f"int({sales_col} >= {threshold})" for threshold in SIZE_BANDS)
    )


def compute_action_rates(actions: DataFrame, measures: DataFrame) -> DataFrame:
    """Compute the mean cost and save rate of past actions by ``kind`` and ``size_band``.

    Valid actions have a kind, a non-negative cost and an outcome of ``saved`` or ``lost``, and are
    deduplicated by ``action_id``. The size band comes from an as-of join to the client's latest
    period in ``measures`` ending on or before the action date. Unmatched actions are dropped.
    """
    valid_actions = actions.filter(
        "kind IS NOT NULL AND cost >= 0 AND outcome IN ('saved', 'lost')"
    )
    valid_actions = repartition_for_size(valid_actions, "action_id", actions.count())
    valid_actions = materialize(valid_actions.dropDuplicates(["action_id"]))
    sizes = measures.filter("sales_net IS NOT NULL").select(
        "client_id",
        "date",
        *named(until=f"lead(date) {CLIENT_HISTORY_WINDOW}", size_band=size_band()),
    )
    sizes = materialize(sizes)
    sizes = repartition_for_size(
        sizes, "client_id", sizes.count() + valid_actions.count()
    )
    mean_cents_sql = "(200 * sum(cost) + count(*)) DIV (2 * count(*))"
    return (
        skew_join(valid_actions, sizes, ["client_id"])
        .filter("date <= action_date AND (until IS NULL OR action_date < until)")
        .groupBy("kind", "size_band")
        .agg(
            *named(
                n_actions="count(*)",
                n_saved="count_if(outcome = 'saved')",
                save_rate="count_if(outcome = 'saved') / count(*)",
                mean_cost=f"CAST(({mean_cents_sql}) * 0.01 AS DECIMAL(12, 2))",
            )
        )
    )


def plan_actions(
    predictions: DataFrame,
    rates: DataFrame,
    budget: float,
    churn_weight: float,
    loss_share: float = LOSS_SHARE,
    min_actions: int = 10,
) -> DataFrame:
    """Run ``allocate_budget`` using the costs and save rates from ``compute_action_rates``.

    Each predicted churner is assigned the action ``kind`` with the highest expected gain for its
    size band, among those observed at least ``min_actions`` times. Clients with none are dropped.
    """
    offers_by_band = (
        rates.filter(f"n_actions >= {min_actions}")
        .groupBy("size_band")
        .agg(
            *named(
                menu="collect_list(struct(kind, save_rate, double(mean_cost) AS cost))"
            )
        )
    )
    gain_sql = f"churn_proba * offer.save_rate * {loss_share}D * greatest(sales_net, 0) - offer.cost"
    best_offer_sql = f"array_max(transform(menu, offer -> struct({gain_sql} AS gain, offer.kind, offer.cost)))"
    churn_proba = correct_for_class_weight("predicted_churn_proba", churn_weight)
    candidates = (
        predictions.filter("predicted_churn = 1")
        .select(
            "client_id",
            "sales_net",
            *named(size_band=size_band(), churn_proba=churn_proba),
        )
        .join(materialize(offers_by_band), "size_band")
        .selectExpr(
            "client_id",
            "sales_net",
            "size_band",
            "churn_proba",
            f"{best_offer_sql} AS best",
        )
        .selectExpr(
            "* EXCEPT (best)", "best.kind", "best.cost", "best.gain AS expected_gain"
        )
    )
    return allocate_budget(materialize(candidates), budget)


def compute_quarter_budget(ledger: DataFrame, quarter_start: Column) -> float:
    """Return a quarter's net budget from the ledger (grants minus cuts), floored at zero."""
    total = (
        ledger.filter(col("quarter_start") == quarter_start)
        .agg(F.sum("amount"))
        .first()[0]
    )
    return float(max(total or 0, 0))

"""Client lifecycle and retention reports, including clients who lapse without a prior sales drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    product,
    sequence,
)

from ebbwatch.functions import latest_day, named, quarters_between
from ebbwatch.model.matrix import MISSING_CODE
from ebbwatch.operators.activity import (
    INACTIVITY_DAYS,
    aggregate_client_days,
    aggregate_client_quarters,
)
from ebbwatch.operators.labels import CLIENT_HISTORY_WINDOW
from ebbwatch.runtime.scratch import materialize

STATES = ("steady", "dropped", "idle")

_MOVEMENT = """
    CASE WHEN last_active IS NULL THEN 'new'
         WHEN last_active < add_months(date, -3) THEN 'returned'
         WHEN last_sales > 0 AND 2 * sales_net < last_sales THEN 'churned'
         WHEN sales_net < last_sales THEN 'shrunk'
         WHEN sales_net > last_sales THEN 'grown'
         ELSE 'flat' END"""


def find_lapsed_clients(
    lines: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Find clients inactive for at least ``inactivity_days`` as of the latest order in the data.

    ``final_year_sales`` covers the 365 days ending on the client's last order date.
    """
    clients = materialize(
        aggregate_client_days(lines)
        .selectExpr(
            "*", "max(date_order) OVER (PARTITION BY client_id) AS date_order_last"
        )
        .groupBy("client_id", "date_order_last")
        .agg(
            *named(
                n_order_days="count(*)",
                mean_gap="try_divide(datediff(date_order_last, min(date_order)), count(*) - 1)",
                final_year_sales="""double(
                    sum(sales_net) FILTER (WHERE datediff(date_order_last, date_order) < 365))""",
            )
        )
    )
    days_since_last_order = datediff(
        latest_day(clients, "date_order_last"), "date_order_last"
    )
    return clients.select(
        "client_id",
        "date_order_last",
        days_since_last_order.alias("days_silent"),
        "n_order_days",
        "mean_gap",
        "final_year_sales",
    ).filter(f"days_silent >= {inactivity_days}")


def find_overdue_clients(
    lines: DataFrame, min_order_days: int = 6, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Find regular clients who have exceeded their longest order gap but have not yet lapsed.

    This flags a weekly buyer within two weeks, long before quarterly totals show a drop.
    ``missed_sales`` is the client's mean daily sales times the days beyond its mean gap.
    """
    gap_expr = "datediff(date_order, lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order))"
    order_stats = materialize(
        aggregate_client_days(lines)
        .select("*", *named(gap=gap_expr))
        .groupBy("client_id")
        .agg(
            *named(
                date_order_last="max(date_order)",
                n_order_days="count(*)",
                mean_gap="avg(gap)",
                longest_gap="max(gap)",
                sales_per_order="double(greatest(sum(sales_net), 0)) / count(*)",
            )
        )
    )
    days_since_last_order = datediff(
        latest_day(order_stats, "date_order_last"), "date_order_last"
    )
    return (
        order_stats.withColumn("days_silent", days_since_last_order)
        .filter(f"n_order_days >= {min_order_days}")
        .filter(f"longest_gap < days_silent AND days_silent < {inactivity_days}")
        .selectExpr(
            "* EXCEPT (sales_per_order)",
            "sales_per_order * (days_silent / mean_gap - 1) AS missed_sales",
        )
    )


def compute_sales_bridge(lines: DataFrame) -> DataFrame:
    """Compare each quarter's sales with the previous quarter's, by client movement category."""
    client_quarters = aggregate_client_quarters(lines).select(
        "*",
        *named(
            last_active=f"lag(date) {CLIENT_HISTORY_WINDOW}",
            last_sales=f"lag(sales_net) {CLIENT_HISTORY_WINDOW}",
            next_active=f"lead(date) {CLIENT_HISTORY_WINDOW}",
        ),
    )
    # Emit each active quarter's movement, plus a 'lost' row for the next quarter if it is inactive.
    movements = client_quarters.selectExpr(f"""stack(2,
            date, {_MOVEMENT}, if(last_active = add_months(date, -3), last_sales, NULL), sales_net,
            add_months(date, 3), if(next_active <=> add_months(date, 3), NULL, 'lost'),
                sales_net, NULL
        ) AS (date, movement, sales_before, sales_now)""")
    bridge = materialize(
        movements.filter("movement IS NOT NULL")
        .groupBy("date", "movement")
        .agg(
            *named(
                n_clients="count(*)",
                sales_before="double(coalesce(sum(sales_before), 0))",
                sales_now="double(coalesce(sum(sales_now), 0))",
            )
        )
    )
    # Exclude the first quarter (no baseline) and the one after the data ends (all appear lost).
    min_date, max_date = bridge.selectExpr(
        "string(min(date))", "string(max(date))"
    ).first()
    return bridge.filter((col("date") > min_date) & (col("date") < max_date))


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active clients and sales by cohort (first order quarter) and ``age`` in quarters.

    Ages with no activity are included.
    """
    activity = materialize(
        aggregate_client_quarters(lines)
        .selectExpr("*", "min(date) OVER (PARTITION BY client_id) AS cohort")
        .groupBy("cohort", "date")
        .agg(*named(n_active="count(*)", sales_net="double(sum(sales_net))"))
    )
    cohort_spine = (
        activity.filter("date = cohort")
        .select(
            "cohort", *named(cohort_size="n_active", last_date=latest_day(activity))
        )
        .withColumn(
            "age", explode(sequence(lit(0), quarters_between("last_date", "cohort")))
        )
        .withColumn("date", expr("add_months(cohort, 3 * age)"))
    )
    return cohort_spine.join(activity, ["cohort", "date"], "left").selectExpr(
        "cohort",
        "age",
        "cohort_size",
        "coalesce(n_active, 0) AS n_active",
        "coalesce(n_active, 0) / cohort_size AS retention",
        "coalesce(sales_net, 0) AS sales_net",
    )


def compute_survival_curves(
    profiles: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Compute Kaplan-Meier survival curves per relationship code, with tenure in 30-day intervals.

    Clients inactive for at least ``inactivity_days`` count as lapsed; all others are censored.
    """
    profiles = materialize(profiles.filter("date_order_last IS NOT NULL"))
    is_lapsed = (
        datediff(latest_day(profiles, "date_order_last"), "date_order_last")
        >= inactivity_days
    )
    tenure = named(tenure="int(datediff(date_order_last, date_order_first) DIV 30)")
    tenure_window = Window.partitionBy("quali_relation").orderBy("tenure")
    n_at_risk = expr("sum(n_lapsed + n_censored)").over(
        Window.partitionBy("quali_relation").orderBy(desc("tenure"))
    )
    return (
        profiles.filter("quali_relation IS NOT NULL")
        .groupBy("quali_relation", *tenure)
        .agg(*named(n_lapsed=count_if(is_lapsed), n_censored=count_if(~is_lapsed)))
        .select(
            "quali_relation",
            "tenure",
            *named(n_at_risk=n_at_risk),
            "n_lapsed",
            "n_censored",
        )
        .withColumn(
            "survival", product(expr("1 - n_lapsed / n_at_risk")).over(tenure_window)
        )
    )


def forecast_states(
    calendar_panel: DataFrame, ratings: DataFrame, n_steps: int = 8
) -> DataFrame:
    """Forecast quarterly client counts per state, using one Markov chain per relationship code.

    ``calendar_panel`` is the output of ``add_calendar_labels``. A client is ``idle`` in a quarter
    without orders, ``dropped`` in the quarter after a churn label, and ``steady`` otherwise. Step 0
    is the latest quarter. A state with no observed outgoing transitions is treated as absorbing.
    """
    state_expr = f"""
        CASE WHEN NOT active THEN 'idle'
             WHEN lag(churn) {CLIENT_HISTORY_WINDOW} = 1 THEN 'dropped'
             ELSE 'steady' END"""
    transitions = (
        calendar_panel.selectExpr("client_id", "date", f"{state_expr} AS state")
        .selectExpr("*", f"lead(state) {CLIENT_HISTORY_WINDOW} AS next_state")
        .join(ratings, "client_id")
    )
    transition_probs = {
        f"{from_state}_{to_state}": f"""coalesce(
            try_divide(count_if(state = '{from_state}' AND next_state = '{to_state}'),
                       count_if(state = '{from_state}' AND next_state IS NOT NULL)),
            {int(from_state == to_state)})"""
        for from_state in STATES
        for to_state in STATES
    }
    initial_counts = [
        f"double(count_if(state = '{state}' AND next_state IS NULL))"
        for state in STATES
    ]
    chains = transitions.groupBy(
        *named(quali_relation=f"coalesce(quali_relation, {MISSING_CODE})")
    ).agg(*named(now=f"array({', '.join(initial_counts)})", **transition_probs))
    next_counts = [
        " + ".join(
            f"path[step][{i}] * {from_state}_{to_state}"
            for i, from_state in enumerate(STATES)
        )
        for to_state in STATES
    ]
    forecast_expr = f"""aggregate(sequence(0, {n_steps}), array(now),
                         (path, step) -> array_append(path, array({', '.join(next_counts)})))"""
    stack_args = ", ".join(f"'{state}', clients[{i}]" for i, state in enumerate(STATES))
    return (
        chains.selectExpr(
            "quali_relation", f"posexplode({forecast_expr}) AS (step, clients)"
        )
        .filter(f"step <= {n_steps}")
        .selectExpr(
            "quali_relation",
            "step",
            f"stack({len(STATES)}, {stack_args}) AS (state, expected_clients)",
        )
    )

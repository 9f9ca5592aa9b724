-- Falls by more than half, with quarters whole or cut at the day on which the data ends.
WITH lines AS (
    SELECT *, (date_order - date_trunc('quarter', date_order)::DATE + 1)::INT AS day_no
    FROM {{lines_in_periods}}
), quarters AS (
    SELECT client_id, date, elapsed_days, coalesce(sum(sales_net), 0) AS whole,
        coalesce(sum(sales_net) FILTER (day_no <= elapsed_days), 0) AS cut
    FROM lines, (SELECT arg_max(day_no, date_order) AS elapsed_days FROM lines)
    GROUP BY client_id, date, elapsed_days
)
SELECT this.date, this.elapsed_days, count(*) AS n_clients,
    count(*) FILTER (2 * this.whole < earlier.whole) AS n_full_drops,
    count(*) FILTER (2 * this.cut < earlier.whole) AS n_cut_drops,
    count(*) FILTER (earlier.cut > 0 AND 2 * this.cut < earlier.cut) AS n_like_drops
FROM quarters AS this JOIN quarters AS earlier
    ON earlier.client_id = this.client_id AND earlier.date + INTERVAL 3 MONTH = this.date
WHERE earlier.whole > 0
GROUP BY this.date, this.elapsed_days

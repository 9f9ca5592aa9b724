-- One row per dataset row and feature.
SELECT client_id, date, split, churn, feature, feature_no,
    ([sales_net, order_time, n_channels, n_branches, n_products, n_order, payment_time,
      sales_change, order_time_change, channel_change, product_change, order_n_change,
      payment_time_change, quali_relation, client_age]::DOUBLE[])[feature_no] AS value
FROM {{churn_dataset}}, {{feature_names}}

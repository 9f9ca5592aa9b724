-- The features in vector order, counted from 1.
SELECT unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
FROM (SELECT ['sales_net', 'order_time', 'n_channels', 'n_branches', 'n_products', 'n_order',
    'payment_time', 'sales_change', 'order_time_change', 'channel_change', 'product_change',
    'order_n_change', 'payment_time_change', 'quali_relation', 'client_age'] AS features)

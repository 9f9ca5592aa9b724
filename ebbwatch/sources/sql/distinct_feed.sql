-- Each feed line once; its redeliveries are equal in all columns.
SELECT DISTINCT * FROM order_feed

-- Training and live rows after the feed and the rating exports.
SELECT * FROM {{churn_dataset raw_lines=lines_with_feed coded_relations=refreshed_relations}}

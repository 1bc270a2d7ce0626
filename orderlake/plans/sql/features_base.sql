-- uses: delivery_features
SELECT * EXCLUDE (delivered_ts) FROM delivery_features WHERE label IS NOT NULL

SELECT * EXCLUDE (anchor) FROM $anchored_product_features WHERE anchor = '2026-04-12'

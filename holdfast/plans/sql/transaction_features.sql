SELECT * EXCLUDE (anchor) FROM $anchored_transaction_features WHERE anchor = '2026-04-12'

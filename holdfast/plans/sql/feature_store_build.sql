SELECT * EXCLUDE (anchor) FROM $anchored_features WHERE anchor = '2026-04-12'

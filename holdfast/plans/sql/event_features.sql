SELECT * EXCLUDE (anchor) FROM $anchored_event_features WHERE anchor = '2026-04-12'

SELECT user_id, channel AS acq_channel
FROM acquisition
WHERE user_id IS NOT NULL AND id IN (SELECT min(id) FROM acquisition GROUP BY user_id)

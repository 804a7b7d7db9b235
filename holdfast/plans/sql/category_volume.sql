SELECT category, count(*) AS cnt, sum(abs(amount))::DECIMAL(28, 2) AS volume
FROM card_transactions
WHERE length(category) > 0
GROUP BY category

SELECT tx_date::DATE AS tx_day, category, count(*) AS cnt,
       sum(abs(amount))::DECIMAL(28, 2) AS volume
FROM (SELECT DISTINCT * FROM card_transactions)
WHERE length(category) > 0 AND tx_date IS NOT NULL
GROUP BY tx_day, category

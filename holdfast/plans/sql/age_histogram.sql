SELECT least((age - 14) * 30 // 61, 29) + 1 AS bin, count(*) AS cnt
FROM app_users
WHERE age BETWEEN 14 AND 75
GROUP BY bin

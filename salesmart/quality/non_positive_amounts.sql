-- The fact rows with a zero or negative amount.
FROM (${fact_rows}) WHERE total_amount <= 0

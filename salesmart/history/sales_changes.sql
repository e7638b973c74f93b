-- The sales that are new or different since July 2024.
SELECT feed, agent_id, transaction_id, if(o.delivered_at IS NULL, 'insert', 'update') AS change,
    CASE WHEN change = 'update' THEN array_to_string(list_where(
        ['date', 'qty', 'amount', 'product', 'channel', 'buyer'],
        [o.bought_date IS DISTINCT FROM n.bought_date, o.qty IS DISTINCT FROM n.qty,
            o.amount IS DISTINCT FROM n.amount, o.product IS DISTINCT FROM n.product,
            o.channel IS DISTINCT FROM n.channel, o.buyer IS DISTINCT FROM n.buyer]), ',') END AS changed_fields,
    o.bought_date AS old_date, n.bought_date AS new_date, o.qty AS old_qty, n.qty AS new_qty,
    o.amount AS old_amount, n.amount AS new_amount
FROM (${current_sales}) n LEFT JOIN (${sales_before_july}) o USING (feed, agent_id, transaction_id)
WHERE change = 'insert' OR changed_fields != ''

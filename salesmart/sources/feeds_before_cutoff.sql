-- Common table expressions that hide what was delivered from the moment in `cutoff` on.
resellers AS (FROM main.resellers WHERE delivered_at < (FROM cutoff)),
products AS (FROM main.products WHERE delivered_at < (FROM cutoff)),
direct_customers AS (FROM main.direct_customers WHERE delivered_at < (FROM cutoff)),
direct_sales AS (FROM main.direct_sales WHERE delivered_at < (FROM cutoff)),
reseller_type1_sales AS (FROM main.reseller_type1_sales WHERE delivered_at < (FROM cutoff)),
reseller_type2_sales AS (FROM main.reseller_type2_sales WHERE delivered_at < (FROM cutoff))

-- The emails that each two agents have in common.
WITH given AS (
    SELECT 0::BIGINT AS agent, lower(trim(email, ' ')) AS email FROM direct_customers
    UNION
    SELECT reseller_id, lower(trim(customer_email, ' ')) FROM (${reseller_rows})
), emails AS (
    SELECT *, count(*) OVER (PARTITION BY agent) AS size FROM given WHERE contains(email, '@')
)
SELECT a.agent AS agent_a, b.agent AS agent_b, a.size AS emails_a, b.size AS emails_b, count(*) AS shared_emails,
    shared_emails / (a.size + b.size - shared_emails) AS jaccard
FROM emails a JOIN emails b ON a.email = b.email AND a.agent < b.agent
GROUP BY a.agent, b.agent, a.size, b.size

WITH spends AS (SELECT customer_id, sum(total_amount) AS spend FROM sales GROUP BY ALL),
shared AS (
    SELECT customer_id, min(customer_id) OVER person AS person_id,
        count(*) OVER person AS person_accounts, spend, sum(spend) OVER person AS joint_spend
    FROM shop_customers
    LEFT JOIN spends USING (customer_id)
    WHERE regexp_full_match(trim(email, ' '), '[^@\s]+@[^@\s]+\.[^@\s]+')
        AND NOT regexp_matches(lower(email), '^ *(-|n/a|no-?reply|noemail|none|null|test|unknown)@')
    WINDOW person AS (PARTITION BY nfc_normalize(lower(trim(email, ' '))))
    QUALIFY person_accounts > 1
)
SELECT customer_id, person_id, person_accounts,
    coalesce(spend, 0) AS account_spend, coalesce(joint_spend, 0) AS person_spend,
    coalesce(own.customer_segment, 'None') AS account_segment,
    coalesce(joint.customer_segment, 'None') AS person_segment
FROM shared
LEFT JOIN spend_segments own ON round(spend, 2) > own.above AND round(spend, 2) <= own.up_to
LEFT JOIN spend_segments joint
    ON round(joint_spend, 2) > joint.above AND round(joint_spend, 2) <= joint.up_to

SELECT *, count(*) OVER same_text AS member_count, min(id) OVER same_text AS keeper_id
FROM api_addresses WINDOW same_text AS (PARTITION BY address)

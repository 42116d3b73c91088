-- One row per value shared with each service of each connected company.
WITH links AS (
    SELECT *, services[service_pos + 1] AS s
    FROM (SELECT *, unnest(range(len(services)))::INT AS service_pos FROM customer_connections)
), entries AS (
    SELECT *, unnest(range(greatest(coalesce(len(s.shared), 0), 1)))::INT AS shared_pos FROM links
)
SELECT seq, service_pos, shared_pos,
    coalesce(nullif(id, ''), nullif(company_connection_id, '')) AS connection_id,
    coalesce(nullif(company_user_id, ''), nullif(company.user_id, '')) AS company_user_id,
    coalesce(nullif(company_name, ''), nullif(company.display_name, '')) AS company_name,
    coalesce(nullif(s.service_link_id, ''), nullif(s.id, '')) AS service_link_id,
    coalesce(nullif(s.service_name, ''), nullif(s.name, '')) AS service_name,
    coalesce(nullif(s.service_code, ''), nullif(s.share_code, '')) AS service_code,
    s.shared[shared_pos + 1].slug AS slug, s.shared[shared_pos + 1].value AS value, s.pending_consent
FROM entries

-- Salted-hash verification of updated values typed by the catalog.
WITH cat AS (SELECT slug, lower(arg_max(type, pos)) AS type FROM field_catalog GROUP BY slug),
u AS (SELECT DISTINCT ON (seq) * FROM field_changes WHERE event = 'field_updated' ORDER BY seq),
t AS (SELECT u.*, coalesce(cat.type, 'text') AS type FROM u LEFT JOIN cat USING (slug))
SELECT seq, slug,
  coalesce(value IS NOT NULL AND value_url IS NULL
    AND type NOT IN ('address', 'bank', 'creditcard', 'photo', 'document', 'legal_document')
    AND NOT (type IN ('date', 'date_of_birth')
             AND regexp_matches(substr(trim(value), 1, 10), '^\d{4}-\d{2}-\d{2}$')
             AND try_cast(substr(trim(value), 1, 10) AS DATE) IS NOT NULL)
    AND verified_salt <> '' AND verified_hash <> ''
    AND sha256(verified_salt || value) = verified_hash, false) AS verified
FROM t

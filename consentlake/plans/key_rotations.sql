-- Latest first-arrival key rotation per key owner.
WITH feed AS (SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq),
r AS (
  SELECT seq,
         CASE WHEN event = 'key_rotated' THEN 'person' ELSE 'service' END AS owner_kind,
         CASE WHEN event = 'key_rotated' THEN coalesce(person_user_id, person_id, share_code)
              ELSE company_share_code || '/' || service_share_code END AS owner_id,
         CASE WHEN event = 'key_rotated' THEN public_key_sha256 END AS pk
  FROM feed f
  WHERE (id IS NULL OR seq = (SELECT min(g.seq) FROM feed g WHERE g.id = f.id))
    AND event IN ('key_rotated', 'service_key_rotated'))
SELECT owner_kind, owner_id, max(seq) AS last_seq, arg_max(pk, seq) AS public_key_sha256
FROM r WHERE owner_id IS NOT NULL GROUP BY owner_kind, owner_id

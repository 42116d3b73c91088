-- Earliest first-arrival outcome per connection request.
WITH feed AS (SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq),
r AS (
  SELECT seq, event, request_id FROM feed f
  WHERE (id IS NULL OR seq = (SELECT min(g.seq) FROM feed g WHERE g.id = f.id))
    AND event IN ('connection_request_accepted', 'connection_request_rejected') AND request_id IS NOT NULL)
SELECT request_id,
       CASE WHEN arg_min(event, seq) = 'connection_request_accepted' THEN 'accepted' ELSE 'rejected' END AS outcome,
       min(seq) AS first_seq, count(DISTINCT seq) AS n_events, count(DISTINCT event) > 1 AS conflicting
FROM r GROUP BY request_id

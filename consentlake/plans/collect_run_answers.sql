-- The company's own answer copies per run, the latest duplicate slug winning.
WITH a AS (
  SELECT id, company_user_id, unnest(answers) AS x, generate_subscripts(answers, 1) AS pos FROM flow_runs)
SELECT id, x.slug AS slug, arg_max(x.value, pos) AS value
FROM a WHERE x.for_user_id = company_user_id AND x.slug IS NOT NULL AND x.value IS NOT NULL
GROUP BY id, x.slug

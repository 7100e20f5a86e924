-- The two-variable PBR score of model v2.
SELECT ticker, snapshot_date, 'v2' AS model_version, 'pbr' AS metric,
       CAST(CASE WHEN pbr <= 0 THEN 0
                 WHEN roe > 20 THEN CASE WHEN pbr < 3 THEN 5 ELSE least(base + 3, 5) END
                 WHEN roe > 15 THEN CASE WHEN pbr < 2 THEN 5 ELSE least(base + 2, 5) END
                 ELSE base END AS BIGINT) AS points
FROM (SELECT *, CASE WHEN pbr < 0.3 THEN 5 WHEN pbr < 0.6 THEN 4 WHEN pbr < 1.0 THEN 3 ELSE 0 END AS base
      FROM fct_metrics WHERE pbr IS NOT NULL)

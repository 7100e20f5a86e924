-- One typed row per quote fetch; numbers read from their JSON text.
SELECT ticker, snapshot_date, ingested_at,
       json_extract_string(payload, '$.longName') AS long_name,
       json_extract_string(payload, '$.shortName') AS short_name,
       json_extract_string(payload, '$.exchange') AS exchange_code,
       json_extract_string(payload, '$.quoteType') AS quote_type,
       json_extract_string(payload, '$.sector') AS sector,
       json_extract_string(payload, '$.industry') AS industry,
       json_extract_string(payload, '$.currency') AS currency,
       json_extract_string(payload, '$.financialCurrency') AS financial_currency,
       CASE WHEN isfinite(so) AND so = floor(so) THEN CAST(so AS BIGINT) END AS shares_outstanding,
       CASE WHEN isfinite(mc) AND mc = floor(mc) THEN CAST(mc AS BIGINT) END AS market_cap,
       TRY_CAST(json_extract_string(payload, '$.currentPrice') AS DOUBLE) AS current_price,
       TRY_CAST(json_extract_string(payload, '$.previousClose') AS DOUBLE) AS previous_close,
       TRY_CAST(json_extract_string(payload, '$.trailingPE') AS DOUBLE) AS trailing_pe
FROM (SELECT *,
             TRY_CAST(json_extract_string(payload, '$.sharesOutstanding') AS DOUBLE) AS so,
             TRY_CAST(json_extract_string(payload, '$.marketCap') AS DOUBLE) AS mc
      FROM raw_quote) q
